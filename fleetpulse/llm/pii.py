"""Personal data, found by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, URL schemes and
cue words such as ``iban``. From each anchor a small parser expands to the boundaries of the
email address, IP address, card number, phone number, login in a URL, account number or
street address, and validates it. Text away from anchors is never parsed.

Defined cases: a null text counts as empty; a text without finds gives an empty list; repeated
rows repeat their result. Only the id and text columns are read.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import pieces

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account", "address")

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/@]+")
# Cue words of identifiers and of street addresses, in lower case.
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "cuenta", "compte", "passport", "ssn")
# Where the house number stands: before the street's name, right behind it, or on either side of "rue de la Paix".
ADDRESS_CUES = {" street": "before", " avenue": "before", " road": "before", " boulevard": "before",
                "straße": "behind", "strasse": "behind", " rue ": "around", " calle ": "around"}
# A plain number is an account only if the text says so; an IBAN has check digits.
ACCOUNT = re.compile(r"\x20?(?:(?:number|no|nr|id)\b\.?\x20?[:#=]?|[:#=])\x20?([0-9][0-9-]{5,18}[0-9])\b")
IBAN = re.compile(r"(?:\x20?(?:number|no|nr)\b\.?)?\x20?[:#=]?\x20?([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{1,4}){3,8})\b")
NAME = r"[^\W\d_a-zß-ÿ][\w'.-]{0,30}"  # begins with a capital
HOUSE_BEFORE = re.compile(rf"(?<![0-9])[0-9]{{1,5}}[A-Za-z]?(?:\x20{NAME}){{1,4}}\Z")
NUMBER_BEFORE = re.compile(r"(?<![0-9])[0-9]{1,5}(?:\x20?(?:bis|ter|[A-Za-z]))?,?\Z")
NUMBER_BEHIND = re.compile(r",?\x20[0-9]{1,5}[A-Za-z]?\b")
STREET_NAME = re.compile(rf"(?:(?:de|du|des|del|la|le|las|los)\x20){{0,2}}{NAME}(?:\x20{NAME}){{0,3}}")

SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def iban_end(text: str, start: int, end: int) -> int | None:
    """Where the IBAN from ``start`` ends, words behind it left out; None if no check digits fit."""
    while end - start >= 15:
        code = text[start:end].replace(" ", "")
        if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return end
        end = text.rfind(" ", start, end)
    return None


def address_span(text: str, at: int, behind: int, number: str) -> tuple[int, int] | None:
    """The address around the street cue from ``at`` to ``behind``, if it has a house number."""
    if number == "before":
        m = HOUSE_BEFORE.search(text, max(0, at - 130), at)
        return m and (m.start(), behind)
    if number == "behind":
        m = NUMBER_BEHIND.match(text, behind)
        while at and text[at - 1].isalpha():
            at -= 1
        return m and (at, m.end())
    if not (name := STREET_NAME.match(text, behind)):
        return None
    if m := NUMBER_BEFORE.search(text, max(0, at - 10), at):
        return m.start(), name.end()
    m = NUMBER_BEHIND.match(text, name.end())
    return m and (at + 1, m.end())


def _byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, (sign if sign in "@+" else "0", 1))
    automaton.add_word("://", ("login", 3))
    for cue in ACCOUNT_CUES:
        automaton.add_word(cue, ("account", len(cue)))
    for cue in ADDRESS_CUES:
        automaton.add_word(cue, (ADDRESS_CUES[cue], len(cue)))
    automaton.make_automaton()
    return automaton


def _lower(text: str) -> str:
    """Lower case without moving positions."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str, int]]:
    """``start, rank, kind, end`` in code points, end exclusive, by start and then rank.

    Of each base kind the finds are those of a left-to-right search that goes on behind each
    match, valid or not. The other kinds are kept unless a base find covers them.
    """
    base, more = [], []
    free = dict.fromkeys(BASE_KINDS, 0)  # where the search for each kind goes on

    def found(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            base.append((start, BASE_KINDS.index(kind), kind, end))

    for last, (anchor, length) in automaton.iter(_lower(text)):
        at = last - length + 1
        if anchor == "0":
            if at >= free["card"] and (m := CARD.match(text, at)):
                digits = re.sub("[ -]", "", m[0])
                found("card", at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
            if at >= free["ip"]:
                if m := IP.match(text, at):
                    found("ip", at, m.end(), all(_byte(p) for p in m[0].split(".")))
                else:  # a later start in the same digits can't match either
                    free["ip"] = DIGITS.match(text, at).end()
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                found("email", start, m.end(), True)
        elif anchor == "+":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                found("phone", at, m.end(), 10 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "login":
            if m := LOGIN.match(text, last + 1):
                more.append((last + 1, "login", m.end()))
        elif anchor == "account":
            if at and text[at - 1].isalnum():
                continue
            if m := ACCOUNT.match(text, last + 1):
                more.append((m.start(1), "account", m.end(1)))
            elif (m := IBAN.match(text, last + 1)) and (end := iban_end(text, m.start(1), m.end(1))):
                more.append((m.start(1), "account", end))
        elif span := address_span(text, at, last + 1, anchor):
            more.append((span[0], "address", span[1]))

    base.sort()
    starts = [span[0] for span in base]
    reach = list(accumulate((span[3] for span in base), max))  # furthest end of the spans so far
    for start, kind, end in set(more):
        before = bisect_right(starts, start)
        if not before or reach[before - 1] < end:
            base.append((start, KINDS.index(kind), kind, end))
    return sorted(base)


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans``: every find in the whole text, with base kinds first where starts are equal."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPANS}"
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in pieces(batches):
            spans = [[dict(zip(("start", "rank", "kind", "end"), s)) for s in find_spans(text, automaton)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, span_type)], ["doc_id", "spans"])

    return rows.mapInArrow(scan, schema)
