"""Line deduplication over a whole corpus, up to one edited word.

A line goes if an earlier line that stays (by document id, then line number) is equal to it or
differs by one word changed, added or left out. So of a chain of lines, each one word from the next,
those stay that are further from all earlier ones that stay. Only the words count, without case and punctuation; a line
without words counts by its marks.

The join is over deletion neighbourhoods: a line emits a hashed key for itself and for each
variant with one word deleted, and lines that share a key meet. What was deleted tells the
edit distance: both at the same position is one changed word, one against none is one word
more; anything else is two edits and no match. In each key only the earliest line of each
kind is remembered, so a key shared by very many lines costs one comparison a line.

A neighbourhood has one key a word, so lines without a partner are left out of it: one edit
leaves the first or the last half of a line as it was, and only lines that share a half with a
different line emit variants. Shared halves are marked in a bitmap of fixed size; as the corpus
grows more lines pass it in vain, but none is missed.

Defined cases: a null text counts as empty; empty lines always stay, and lines under
``NEAR_WORDS`` words go only if equal; repeated lines within a document go too. In
``repeated_lines``, rows without an id are left out, and lines with one number in documents of one
id are the same line; ``drop_repeated_lines`` tells all rows apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import MIX, mix, pieces, word_hashes
from fleetpulse.session import work_table

NEAR_WORDS = 5
BITMAP_BITS = 1 << 27  # 16 MiB
UNMIX = np.uint64(pow(int(MIX), -1, 1 << 64))


class Lines:
    """The lines of some texts with at least so many words, with the hash of any run of their words."""

    def __init__(self, texts: pa.Array, least: int) -> None:
        lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
        words, begins = word_hashes(lists.values)
        offsets = lists.offsets.to_numpy()
        row = np.repeat(np.arange(len(texts)), np.diff(offsets))
        kept = np.flatnonzero(np.diff(begins) >= least)
        self.row, self.number = row[kept], kept - offsets[row[kept]]
        self.begin, self.end = begins[kept], begins[kept + 1]
        self.words = self.end - self.begin
        self.texts = lists.values.take(pa.array(kept[self.words == 0]))  # of lines without words
        count = len(words) + 1
        self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, MIX)]))
        self.unpower = np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, UNMIX)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * self.power[:len(words)])])
        # The same words told by their place in the line, and by the place before.
        place = np.arange(len(words), dtype=np.uint64) - np.repeat(begins[:-1], np.diff(begins)).astype(np.uint64)
        self.placed, self.moved = (np.concatenate([[np.uint64(0)], np.cumsum(mix(words ^ mix(place + shift)))])
                                   for shift in (MIX, MIX - np.uint64(1)))

    def run(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``begin`` to before ``end``, alike wherever they stand."""
        return (self.sums[end] - self.sums[begin]) * self.unpower[begin]

    def full(self) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of every line: of its words, or of its marks where it has no words; 0 for empty lines."""
        hashes = self.run(self.begin, self.end), self.placed[self.end] - self.placed[self.begin]
        if len(self.texts):
            marks = pc.utf8_trim_whitespace(self.texts).to_numpy(zero_copy_only=False)
            for values, key in zip(hashes, ("0123456789abcdef", "fedcba9876543210")):
                values[self.words == 0] = np.where(marks == "", np.uint64(0), pd.util.hash_array(marks, hash_key=key))
        return hashes

    def halves(self) -> np.ndarray:
        """Four keys a line: its first and last half, rounded down and up, so lengths that differ by one meet."""
        keys = []
        for side in (0, 1):
            for half in (self.words // 2, (self.words + 1) // 2):
                part = (self.run(self.begin, self.begin + half), self.run(self.end - half, self.end))[side]
                keys.append(mix(part + mix(half.astype(np.uint64) * np.uint64(2) + np.uint64(side))))
        return np.stack(keys, 1)

    def neighbourhood(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, deleted position (-1: none) and key of every variant of the chosen lines."""
        count = self.words[chosen]
        line = np.repeat(chosen, count + 1)
        position = np.arange(len(line)) - np.repeat(np.cumsum(count + 1) - count - 1, count + 1) - 1
        begin, end = self.begin[line], self.end[line]
        at = begin + np.maximum(position, 0)
        shorter = self.run(begin, at) + (self.sums[end] - self.sums[at + 1]) * self.unpower[begin + 1]
        placed = self.placed[at] - self.placed[begin] + self.moved[end] - self.moved[at + 1]
        whole = position < 0
        return line, position, mix(np.where(whole, self.run(begin, end), shorter)
                                   ^ mix(np.where(whole, self.placed[end] - self.placed[begin], placed)))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, line, first_doc, first_line``: every line to remove, numbered from 0, and an earlier one like it that stays."""
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lines = Lines(batch.column("text"), 0)
            full, check = lines.full()
            halves = lines.halves()
            listed = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(np.where(lines.words >= NEAR_WORDS, 4, 0))]), pa.int32()),
                _long(halves[lines.words >= NEAR_WORDS].ravel()))
            hashed = pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(lines.row)), pa.array(lines.number, pa.int32()),
                 _long(mix(full)), _long(check), listed], ["doc_id", "line", "hash", "check", "halves"])
            yield hashed.filter(pa.array(full != 0))

    lines = work_table(texts.mapInArrow(whole, f"doc_id {kind}, line int, hash long, check long, halves array<long>"), "lines")
    place = F.struct("doc_id", "line")

    # Equal lines.
    met = lines.repartition("hash", "check")  # once, for the first of each and for its copies
    first = met.groupBy("hash", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    equal = met.join(first, ["hash", "check"]).where(F.col("first") < place).select("doc_id", "line", "first")

    # Halves that two different lines share.
    shared = (lines.select("hash", F.explode(F.array_distinct("halves")).alias("half")).groupBy("half")
              .agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high")
              .select(F.pmod("half", F.lit(BITMAP_BITS)).alias("bit")))
    marks = shared.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 8 + 4096, np.uint8)
    for bucket, bits in zip(marks["bucket"].to_pylist(), marks["bits"].to_pylist()):
        at = (bucket - 1) * 4096 if bucket else BITMAP_BITS // 8
        bitmap[at:at + len(bits)] |= np.frombuffer(bits, np.uint8)
    sent = spark.sparkContext.broadcast(bitmap)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = sent.value
        for batch in pieces(batches):
            lines = Lines(batch.column("text"), NEAR_WORDS)
            slot = _bit_slot(lines.halves())
            chosen = np.flatnonzero(((marked[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).any(axis=1))
            full = mix(lines.run(lines.begin, lines.end))
            document = pc.rank(batch.column("doc_id"), tiebreaker="min").to_numpy()[lines.row[chosen]]
            chosen = chosen[np.lexsort((lines.number[chosen], document))]
            chosen = np.sort(chosen[np.unique(full[chosen], return_index=True)[1]])  # of equal lines here the earliest
            line, position, key = lines.neighbourhood(chosen)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(lines.row[line])), pa.array(lines.number[line], pa.int32()),
                 pa.array(position, pa.int32()), _long(key)], ["doc_id", "line", "deleted", "key"])

    keyed = work_table(texts.mapInArrow(variants, f"doc_id {kind}, line int, deleted int, key long"), "variants")
    near = _near_staying(keyed)
    moved = near.select(F.struct("doc_id", "line").alias("first"), F.col("first").alias("staying"))
    equal = equal.join(moved, "first", "left").select("doc_id", "line", F.coalesce("staying", "first").alias("first"))
    return (equal.unionByName(near).groupBy("doc_id", "line").agg(F.min("first").alias("first"))
            .select("doc_id", "line", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line")))


def _earliest_near(keyed: DataFrame) -> DataFrame:
    """``doc_id, line, first, open``: the earliest line like each one, of those that stay if there is any.

    ``keyed`` tells of each line whether it is still ``open``, that is, not known to stay.
    """
    keyed = keyed.repartition("key")  # once, for the earliest lines and for those that look for them
    place = F.struct("open", "doc_id", "line")
    firsts = (keyed.groupBy("key", "deleted", "open").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
              .groupBy("key").agg(F.collect_list(F.struct("deleted", "first")).alias("firsts"), F.sum("n").alias("n"))
              .where("n > 1"))
    earlier = lambda f: F.struct(f["first"]["doc_id"], f["first"]["line"]) < F.struct("doc_id", "line")
    one_edit = lambda f: (f["deleted"] == F.col("deleted")) | ((f["deleted"] < 0) != (F.col("deleted") < 0))
    like = F.filter("firsts", lambda f: one_edit(f) & earlier(f))
    return (keyed.join(firsts, "key").withColumn("first", F.array_min(F.transform(like, lambda f: f["first"])))
            .where("first IS NOT NULL").groupBy("doc_id", "line").agg(F.min("first").alias("first"))
            .select("doc_id", "line", F.struct("first.doc_id", "first.line").alias("first"), "first.open"))


def _near_staying(keyed: DataFrame) -> DataFrame:
    """``doc_id, line, first``: every line with an earlier one like it that stays, and the earliest of these.

    A line without an earlier one like it stays, and lines like it go. What is then open are lines
    like none that stays so far but like another open one; they are few, and only they and the
    lines that share a key with them are looked at again, until none is open.
    """
    line, gone = ["doc_id", "line"], []
    found = work_table(_earliest_near(keyed.withColumn("open", F.lit(True))).drop("open"), "near")
    behind = found.select(F.struct(*line).alias("first"), F.lit(True).alias("open"))
    found = work_table(found.join(behind, "first", "left").select(*line, "first", F.coalesce("open", F.lit(False)).alias("open")), "near")
    while True:
        gone.append(found.where("NOT open").select(*line, "first"))
        still_open = found.where("open").select(*line, "open")
        if still_open.isEmpty():
            return reduce(DataFrame.unionByName, gone)
        keys = keyed.join(still_open, line, "left_semi").select("key").distinct()
        keyed = work_table(keyed.join(keys, "key", "left_semi").join(gone[-1], line, "left_anti")
                           .drop("open").join(still_open, line, "left").withColumn("open", F.coalesce("open", F.lit(False))), "open")
        found = work_table(_earliest_near(keyed).join(still_open.select(*line), line, "left_semi"), "near")


def _bit_slot(keys: np.ndarray) -> np.ndarray:
    """Where SQL's bitmap functions put the bit of ``keys`` modulo the bitmap's size."""
    bit = keys.view(np.int64) % BITMAP_BITS
    return np.where(bit == 0, BITMAP_BITS, bit - 1)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every column, ``text`` without its repeated lines; documents left without any line are dropped.

    Every row is compared by a key of its own, in order of ids with missing ones last, so ids may
    repeat or be missing.
    """
    row_id = F.col("row")[id_col]
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("read")) \
        .repartitionByRange(row_id.asc_nulls_last(), "read").sortWithinPartitions(row_id.asc_nulls_last(), "read")
    rows = work_table(rows.select(F.monotonically_increasing_id().alias("key"), "row"), "rows")
    gone = repeated_lines(rows.select("key", F.col("row")[text_col].alias("text")), "key") \
        .groupBy(F.col("doc_id").alias("key")).agg(F.collect_set("line").alias("gone"))
    kept = F.filter(F.split(F.col("row")[text_col], "\n"), lambda line, i: ~F.array_contains("gone", i))
    rows = rows.join(gone.hint("merge"), "key", "left") \
        .withColumn("kept", F.when(F.col("gone").isNotNull(), F.array_join(kept, "\n")))
    rows = rows.where(F.col("kept").isNull() | F.col("kept").rlike(r"\S"))
    return rows.select(*(F.coalesce("kept", F.col("row")[c]).alias(c) if c == text_col else F.col("row")[c].alias(c)
                         for c in docs.columns))
