"""Secret scan: credentials by pattern, and random-looking strings by sliding-window entropy.

Everything is built from SQL functions. Positions come from one regular expression that
captures the gap before each match as well as the match, so running sums of lengths give
code-point offsets. Entropy is computed over each window of a candidate string from running
character counts: a step adds the character that enters and removes the one that leaves.

Defined cases: a null text counts as empty; a text without secrets gives empty arrays; rows
are independent, so repeated rows repeat their result. Only the id and text columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind, pattern with the whole match as a group, group whose length counts, least length
PATTERN_KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 3, 6),
    ("access", r"(AKIA[A-Z0-9]+)", 2, 20),
    ("hex", r"([0-9a-f]{24,}+)", 2, 24),
)

# Character classes of candidate strings: kind, alphabet, pattern, least entropy in bits.
# A random window of 20 has about 3.4 bits over 16 symbols, 3.8 over 36 and 4.1 over 64.
WINDOW = 20
ENTROPY_KINDS = (
    ("random_hex", "0123456789abcdefABCDEF", r"((?<![A-Za-z0-9+/_=-])[0-9A-Fa-f]{20,}+(?![A-Za-z0-9+/_=-]))", 3.0),
    # Slashes part paths and an equals sign ends a name, so neither is in a candidate, but for padding behind it.
    ("random_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+_=-",
     r"((?<![A-Za-z0-9+_-])(?=[A-Za-z+_-]*+[0-9])(?=[a-z0-9+_-]*+[A-Z])[A-Za-z0-9+_-]{20,}+(?:={1,2}+(?![A-Za-z0-9+_=-]))?+)", 3.8),
    ("random_lower", "abcdefghijklmnopqrstuvwxyz0123456789",
     r"((?<![A-Za-z0-9])(?=[a-z]*+[0-9])(?=[0-9a-f]*+[g-z])[a-z0-9]{20,}+(?![A-Za-z0-9]))", 3.4),
)

# Strings that look random but are no secrets: UUIDs, alphabets and digits in order, examples, and
# words and numbers joined by dashes or underscores.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|sample|placeholder|changeme"
    r"|abcdefgh|01234567|^sha(256|384|512)-"
    r"|(?-i:^(?:[_-]*+(?:[A-Z]?+[a-z]++|[A-Z]++|[A-Za-z]?+[0-9]{1,8}+)(?=[_-]|$))++[_-]*+$)"
)

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _matches(text: Column, pattern: str, value_group: int) -> Column:
    """``gap, hit, value, text`` of each match, left to right; the last one may be an empty match at the end."""
    whole = F.lit(rf"(?s)(.*?)(?:{pattern}|\z)")
    part = lambda group: F.regexp_extract_all(text, whole, F.lit(group))
    return F.when(text.rlike(pattern), F.arrays_zip(
        part(1).alias("gap"), part(2).alias("hit"), part(value_group).alias("value")))


def _placed(matches: Column, rank: int, kind: str, keep) -> Column:
    """Spans of the matches that ``keep`` accepts; the others still move the position on."""
    def step(state, m):
        start = state["at"] + F.length(m["gap"])
        end = start + F.length(m["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(keep(m), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.coalesce(F.aggregate(matches, zero, step, lambda s: s["spans"]), F.array().cast(SPAN))


def _peak_entropy(string: Column, alphabet: str) -> Column:
    """Largest Shannon entropy of any ``WINDOW`` consecutive characters, in bits."""
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def step(state, ch, i, chars):
        entering = F.instr(F.lit(alphabet), ch)
        leaving = F.when(i >= WINDOW, F.instr(F.lit(alphabet), F.get(chars, i - WINDOW))).otherwise(F.lit(0))
        counts, total = state["counts"], state["sum"]
        n_in = F.get(counts, entering - 1)
        n_out = F.when(leaving > 0, F.get(counts, leaving - 1)).otherwise(F.lit(0))
        same = entering == leaving
        moved = F.when(same, total).otherwise(
            total + weight(n_in + 1) - weight(n_in) + F.when(leaving > 0, weight(n_out - 1) - weight(n_out)).otherwise(F.lit(0.0)))
        counts = F.when(same, counts).otherwise(F.transform(
            counts, lambda n, k: n + (k == entering - 1).cast("int") - (k == leaving - 1).cast("int")))
        entropy = F.log2(F.lit(float(WINDOW))) - moved / WINDOW
        peak = F.when(i >= WINDOW - 1, F.greatest(state["peak"], entropy)).otherwise(state["peak"])
        return F.struct(counts.alias("counts"), moved.alias("sum"), peak.alias("peak"))

    chars = F.split(string, "")
    zero = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"))
    numbered = F.transform(chars, lambda c, i: F.struct(c.alias("c"), i.alias("i")))
    return F.aggregate(numbered, zero, lambda s, x: step(s, x["c"], x["i"], chars), lambda s: s["peak"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans, extra``: spans by pattern, and high-entropy spans that overlap none of them.

    Each span is ``start, rank, kind, end`` in code points with the end exclusive, sorted by
    start and then by kind in the order of the tables above.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    by_pattern = [
        _placed(_matches(text, pattern, group), rank, kind, lambda m, n=least: F.length(m["value"]) >= n)
        for rank, (kind, pattern, group, least) in enumerate(PATTERN_KINDS)]
    by_entropy = [
        _placed(_matches(text, pattern, 2), len(PATTERN_KINDS) + rank, kind,
                lambda m, a=alphabet, h=bits: (F.length(m["hit"]) >= WINDOW) & ~m["hit"].rlike(ALLOW_LIST)
                & (_peak_entropy(m["hit"], a) >= h))
        for rank, (kind, alphabet, pattern, bits) in enumerate(ENTROPY_KINDS)]
    rows = rows.select("doc_id", F.array_sort(F.concat(*by_pattern)).alias("spans"),
                       F.array_sort(F.concat(*by_entropy)).alias("random"))
    free = F.filter("random", lambda r: ~F.exists("spans", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    return rows.select("doc_id", "spans", free.alias("extra"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
