"""Benchmark decontamination: find test items, whole or lightly edited, inside documents.

A document holds an item when at least ``threshold`` of the item's five-word shingles, weighted
by how often the item has each, stand in one item-sized window of it.

Windows of every document get a SimHash, computed from running sums over the words' hash bits,
and meet the SimHashes of the items' own windows in a multi-index: with the 64 bits in
``RADIUS + 1`` blocks, two fingerprints within the radius agree in at least one block. Window
size and step depend on the item's length, so that an item that reaches the threshold leaves
some window untouched by its edits (see ``clean_run``); the radius also catches others. Each
hit is then compared exactly.

Defined cases: null texts and items count as empty, and an empty item matches nothing; an item
of fewer than five words has one shingle of all its words; equal items match the same
documents; repeated rows repeat their matches. Only the id and text columns are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import SHINGLE_WORDS, mix, pieces, shingle_hashes, word_hashes

RADIUS = 3
BLOCKS = RADIUS + 1
BLOCK_BITS = 64 // BLOCKS
CHUNK = 4096  # words whose running sums fit a core's cache
ITEMS_A_PASS = 20_000  # items that are sent to the executors at once; more take further passes
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 11, 16, 22, 32, 45, 64, 90, 128)


def clean_run(words: int, threshold: float, size: int = SHINGLE_WORDS) -> int:
    """Words in a row that edits of single words must leave as they are in an item that still reaches the threshold.

    A changed or missing word breaks ``size`` shingles, an added one ``size - 1``, and one that
    repeats the word beside it only ``size - 2``.
    """
    shingles = max(words - size + 1, 1)
    missing = int((1 - threshold) * shingles + 1e-9)
    return -(-(shingles - missing) // (missing // max(size - 2, 1) + 1)) + min(words, size) - 1


def window_hashes(words: np.ndarray, windows: list[tuple[int, np.ndarray]]) -> list[np.ndarray]:
    """SimHash of the ``size`` words from each place of ``(size, places)``, places in rising order: each bit by majority."""
    found = [np.zeros(len(places), np.uint64) for _, places in windows]
    longest = max((size for size, _ in windows), default=0)
    scrambled = mix(words).view(np.uint8).reshape(-1, 8)
    sums = np.zeros((CHUNK + longest + 1, 64), np.uint16)  # differences stay right when sums wrap
    for low in range(0, len(words), CHUNK):
        part = scrambled[low:low + CHUNK + longest]
        np.cumsum(np.unpackbits(part, axis=1), axis=0, dtype=np.uint16, out=sums[1:len(part) + 1])
        for (size, places), result in zip(windows, found):
            a, b = np.searchsorted(places, [low, low + CHUNK])
            at = places[a:b] - low
            ones = sums[at + size]
            ones -= sums[at]
            result[a:b] = np.packbits(ones > size // 2, axis=1).view(np.uint64).ravel()
    return found


class ItemIndex:
    """Fingerprints of all windows of the items, by window size, with a table for each block of bits."""

    def __init__(self, items: pa.Table, threshold: float) -> None:
        self.threshold = threshold
        self.ids = items["item_id"].combine_chunks()
        words, begins = word_hashes(items["text"].combine_chunks())
        self.lengths = np.diff(begins)
        shingles, first = shingle_hashes(words, begins)
        self.shingles = [np.unique(shingles[a:b], return_counts=True) for a, b in zip(first, first[1:])]
        by_size = defaultdict(list)
        for item, length in enumerate(self.lengths):
            if length:
                run = clean_run(length, threshold)
                by_size[max(s for s in WINDOW_SIZES if s <= max(0.7 * run, 1))].append((item, run))
        self.groups = []
        for size, members in by_size.items():
            step = min(run for _, run in members) - size + 1
            item = np.concatenate([np.full(self.lengths[i] - size + 1, i) for i, _ in members])
            offset = np.concatenate([np.arange(self.lengths[i] - size + 1) for i, _ in members])
            order = np.argsort(begins[item] + offset, kind="stable")
            item, offset = item[order], offset[order]
            prints, = window_hashes(words, [(size, begins[item] + offset)])
            tables = []
            for block in range(BLOCKS):
                value = self.block(prints, block)
                tables.append((np.argsort(value, kind="stable"),
                               np.concatenate([[0], np.cumsum(np.bincount(value, minlength=1 << BLOCK_BITS))])))
            self.groups.append((size, step, item, offset, prints, tables))

    @staticmethod
    def block(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def hits(self, words: np.ndarray, begins: np.ndarray) -> set[tuple[int, int, int]]:
        """Text, item and the place where the item would start, for all windows within the radius."""
        found, windows, texts = set(), [], []
        for size, step, *_ in self.groups:
            counts = np.maximum((np.diff(begins) - size) // step + 1, 0)
            text = np.repeat(np.arange(len(counts)), counts)
            texts.append(text)
            windows.append((size, begins[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))))
        for (_, _, item, offset, prints, tables), (_, at), text, seen in zip(
                self.groups, windows, texts, window_hashes(words, windows)):
            for block, (order, first) in enumerate(tables):
                value = self.block(seen, block)
                some = np.flatnonzero(first[value + 1] > first[value])
                low, many = first[value[some]], first[value[some] + 1] - first[value[some]]
                window = np.repeat(some, many)
                entry = order[np.arange(len(window)) - np.repeat(np.cumsum(many) - many - low, many)]
                near = np.bitwise_count(seen[window] ^ prints[entry]) <= RADIUS
                window, entry = window[near], entry[near]
                found.update(zip(text[window].tolist(), item[entry].tolist(), (at[window] - offset[entry]).tolist()))
        return found

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """Text, item and similarity of every item that reaches the threshold."""
        words, begins = word_hashes(texts)
        best: dict[tuple[int, int], float] = {}
        for text, item, start in self.hits(words, begins):
            length = self.lengths[item]
            slack = 1 + length // 20  # words added or left out before the window move its start
            part = words[max(begins[text], start - slack):min(begins[text + 1], start + length + slack)]
            window, seen = np.unique(shingle_hashes(part, np.array([0, len(part)]), min(SHINGLE_WORDS, length))[0], return_counts=True)
            wanted, weight = self.shingles[item]
            _, a, b = np.intersect1d(wanted, window, assume_unique=True, return_indices=True)
            similarity = np.minimum(weight[a], seen[b]).sum() / weight.sum()
            if similarity >= self.threshold - 1e-9:
                best[text, item] = max(best.get((text, item), 0.0), float(similarity))
        return [(text, item, similarity) for (text, item), similarity in sorted(best.items())]


def item_indexes(items: DataFrame, threshold: float) -> Iterator[Broadcast]:
    """An index for each ``ITEMS_A_PASS`` or so of the ``item_id, text`` rows, sent to all executors."""
    passes = -(-items.count() // ITEMS_A_PASS)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex(part, threshold))


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, similarity`` for every benchmark item that a document holds.

    The items are a query set: they are read in passes of ``ITEMS_A_PASS``, each against all documents.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    items = items.select(F.col(item_id_col).alias("item_id"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    schema = (f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {items.schema['item_id'].dataType.simpleString()}, similarity double")
    found = docs.sparkSession.createDataFrame([], schema)
    for number, index in enumerate(item_indexes(items, threshold)):
        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                rows = index.value.matches(batch.column("text"))
                text, item, similarity = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text, pa.int64())), index.value.ids.take(pa.array(item, pa.int64())),
                     pa.array(similarity, pa.float64())], ["doc_id", "item_id", "similarity"])

        found = found.unionByName(texts.mapInArrow(search, schema)) if number else texts.mapInArrow(search, schema)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whatever their ids.

    Rows are dropped where they are read, so nothing is joined or shuffled.
    """
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    for index in item_indexes(items, threshold):
        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, text_col):
                clean = np.ones(batch.num_rows, bool)
                clean[[text for text, _, _ in index.value.matches(batch.column(text_col))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
