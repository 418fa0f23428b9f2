"""Chat formatting: conversations to text segments with a loss flag for each.

A template names the control strings, the roles whose text is learnt, and a finite-state
machine over roles. Texts are escaped so that no control string can occur inside them, and
``read_turns`` gets the turns back from the formatted text alone.

Defined cases: null texts and roles count as empty; rows of one conversation are ordered by
turn, then role and text, and repeated rows are repeated turns; a null turn comes first; rows
without a conversation id form one conversation. Conversations that break the turn order are
formatted too, with ``valid`` false. Only the four named columns are read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings all start with ``<|``, which escaping keeps out of texts and role names."""

    turn: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>"
    learn: tuple[str, ...] = ("assistant",)
    # state -> role -> next state; a role that a state doesn't list breaks the order
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    final: tuple[str, ...] = ("answered",)


def escape(text: Column) -> Column:
    """Double each backslash, then put one inside each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _final_state(roles: Column, template: ChatTemplate) -> Column:
    def move(state, role):
        next_state = F.lit("broken")
        for source, targets in template.moves.items():
            for name, target in targets.items():
                next_state = F.when((state == source) & (role == name), F.lit(target)).otherwise(next_state)
        return next_state

    return F.aggregate(roles, F.lit("start"), move)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, segments, valid``: segments are ``text, loss`` and joined give the training text."""
    rows = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                 F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("row"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def segments(row):
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(F.concat(F.lit(template.turn), escape(row["role"]), F.lit(template.body)), F.lit(False)),
            segment(escape(row["text"]), row["role"].isin(*template.learn)),
            segment(F.lit(template.end), F.lit(False)))

    return chats.select(
        "conv_id", F.flatten(F.transform("rows", segments)).alias("segments"),
        _final_state(F.transform("rows", lambda r: r["role"]), template).isin(*template.final).alias("valid"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text that is learnt, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``role, text`` of each turn, read back from the formatted text."""
    quoted = lambda mark: "\\Q" + mark + "\\E"
    parts = F.split(formatted, quoted(template.turn))
    bodies = F.slice(parts, F.lit(2), F.size(parts) - 1)

    def turn(part):
        role_and_text = F.split(part, quoted(template.body))
        text = F.get(role_and_text, F.lit(1))
        return F.struct(unescape(F.get(role_and_text, F.lit(0))).alias("role"),
                        unescape(F.substring(text, F.lit(1), F.length(text) - len(template.end))).alias("text"))

    return F.transform(bodies, turn)
