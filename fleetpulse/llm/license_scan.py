"""Licence notices inside documents: known phrases, and licence texts that may be edited.

The texts are found by an exact containment join of word sets. A block is a run of consecutive
words, a quarter longer than the licence text, anywhere in a document; it matches if it holds 80 %
or more of the text's different words. Three filters leave few blocks to count:

* prefix: with the words of a text ordered from rare to frequent over all documents, a matching
  block holds one of the first 20 % or so. Only blocks around such a rare word are looked at.
* length: a block with fewer words of the text than needed can't match.
* position: so many words of the text must stand around the rare word, within a block's reach.

The share is then counted for every block that is left, so no match is missed. Where blocks of
two texts overlap, the one with the larger share counts, then the longer text, since licences quote
each other.

Defined cases: null texts count as empty; a document without finds gives empty lists; repeated
rows repeat their result; a table without rows gives none. Only the id and text columns are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.license_texts import PHRASES, TEMPLATES
from fleetpulse.llm.words import pieces

# What stands between words: all of ASCII but digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_SHARE = 0.8

PHRASE_TYPE = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
BLOCK_TYPE = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())]))
SCHEMA = ("n_words bigint, phrases array<struct<label:string,word:bigint>>, "
          "blocks array<struct<label:string,word:bigint,share:double>>")


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, with A to Z in lower case, and where each text's words begin."""
    lower = pc.ascii_lower(texts)  # before the cast: Arrow mixes up the texts of a slice that was cast
    lists = pc.split_pattern_regex(pc.fill_null(lower.cast(pa.large_string()), ""), GAPS)
    real = pc.not_equal(lists.values, "")  # gaps at the ends of a text leave empty strings
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return lists.values.filter(real).dictionary_encode(), before[lists.offsets.to_numpy()]


def _codes(words: pa.DictionaryArray, known: pa.Array) -> np.ndarray:
    """Each word's place in ``known``, or -1."""
    places = pc.fill_null(pc.index_in(words.dictionary, value_set=known), -1).to_numpy(zero_copy_only=False)
    return places[words.indices.to_numpy()] if len(places) else np.zeros(0, np.int32)


def word_counts(docs: DataFrame, known: list[str], text_col: str = "text") -> dict[str, int]:
    """How often each of the ``known`` words occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in pieces(batches):
            codes = _codes(split_words(batch.column("text"))[0], pa.array(known, pa.large_string()))
            total += np.bincount(codes[codes >= 0], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(known, pa.string()), pa.array(total)], ["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n bigint")
    return {r.word: r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


@dataclass
class Template:
    """A licence text as places in the list of known words."""

    label: str
    size: int           # different words
    needed: int         # of which a block must hold so many
    block: int          # words of a block
    rank: np.ndarray    # by known word: its place from rare to frequent, or -1


class LicenseIndex:
    """Phrases and licence texts, ready to be found in batches of documents."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]], least_share: float) -> None:
        split = lambda text: split_words(pa.array([text]))[0].to_pylist()
        self.phrases = [(label, split(phrase)) for phrase, label in phrases.items()]
        self.texts = [(label, split(text)) for label, text in templates]
        self.known = sorted({w for _, words in self.phrases + self.texts for w in words})
        self.least_share = least_share
        self.templates: list[Template] = []

    def order(self, counts: dict[str, int]) -> None:
        """Order the words of each text by how often they occur in all documents."""
        place = {word: i for i, word in enumerate(self.known)}
        for label, words in self.texts:
            rank = np.full(len(self.known) + 1, -1)  # the last entry is for code -1
            for i, word in enumerate(sorted(set(words), key=lambda w: (counts.get(w, 0), w))):
                rank[place[word]] = i
            size = len(set(words))
            if size:
                self.templates.append(Template(label, size, math.ceil(self.least_share * size - 1e-9),
                                               math.ceil(len(words) / self.least_share), rank))

    def find_phrases(self, codes: np.ndarray, doc_of: np.ndarray) -> list[tuple[int, int, str]]:
        """``document, place, label`` of each phrase, places being those in ``codes``."""
        found = []
        for label, words in self.phrases:
            at = np.flatnonzero(codes == self.known.index(words[0]))
            at = at[at + len(words) <= len(codes)]
            for i, word in enumerate(words[1:], 1):
                at = at[(codes[at + i] == self.known.index(word)) & (doc_of[at + i] == doc_of[at])]
            found += [(int(doc_of[p]), int(p), label) for p in at]
        return sorted(found)

    def find_blocks(self, codes: np.ndarray, doc_of: np.ndarray) -> list[tuple[int, int, str, float]]:
        """``document, place, label, share`` of the best matching block wherever a licence text stands."""
        found = [(*match, t.size) for t in self.templates for match in self._blocks_of(t, codes, doc_of)]
        kept: dict[int, list[tuple]] = {}
        for match in sorted(found, key=lambda m: (-m[3], -m[5], m[2])):
            doc, start, _, _, end, _ = match
            overlaps = lambda k: min(k[4], end) - max(k[1], start) > min(k[4] - k[1], end - start) / 2
            if not any(map(overlaps, kept.setdefault(doc, []))):
                kept[doc].append(match)
        return sorted(m[:4] for matches in kept.values() for m in matches)

    @staticmethod
    def _blocks_of(t: Template, codes: np.ndarray, doc_of: np.ndarray) -> Iterator[tuple[int, int, str, float, int]]:
        rank = t.rank[codes]
        at = np.flatnonzero(rank >= 0)
        rank = rank[at]
        # A block's length between two documents keeps blocks from reaching over.
        place = at + doc_of[at] * t.block
        rare = place[rank <= t.size - t.needed]
        around = np.searchsorted(place, rare + t.block) - np.searchsorted(place, rare - t.block, "right")
        rare = rare[around >= t.needed]
        if not len(rare):
            return
        right = np.searchsorted(rare, place)
        near = (place - rare[np.maximum(right - 1, 0)] < t.block) & (right > 0) \
            | (rare[np.minimum(right, len(rare) - 1)] - place < t.block) & (right < len(rare))
        at, place, rank = at[near], place[near], rank[near]
        # A word counts for the blocks that begin behind its last occurrence and not behind itself.
        by_word = np.lexsort((place, rank))
        last = np.full(len(place), -t.block, np.int64)
        again = by_word[1:][rank[by_word[1:]] == rank[by_word[:-1]]]
        last[again] = place[by_word[:-1][rank[by_word[1:]] == rank[by_word[:-1]]]]
        edges = np.concatenate([place + 1, np.maximum(last + 1, place - t.block + 1)])
        change = np.repeat([-1, 1], len(place))
        order = np.lexsort((change, edges))
        held = np.cumsum(change[order])
        full = np.flatnonzero(held >= t.needed)
        if not len(full):
            return
        for run in np.split(full, np.flatnonzero(np.diff(edges[order][full]) >= t.block) + 1):
            best = run[np.argmax(held[run])]
            # The block's first word of the text; a block may begin before its document does.
            first = int(at[np.searchsorted(place, edges[order][best])])
            yield int(doc_of[first]), first, t.label, float(held[best] / t.size), first + t.block


def _lists(found: list[tuple], begins: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Finds of all documents as one list for each, with places counted from the document's first word."""
    doc = np.array([f[0] for f in found], np.int64)
    columns = [pa.array([f[2] for f in found], pa.string()), pa.array(np.array([f[1] for f in found], np.int64) - begins[doc])]
    columns += [pa.array([f[3] for f in found], pa.float64())] if kind == BLOCK_TYPE else []
    offsets = np.searchsorted(doc, np.arange(len(begins)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(kind.value_type)))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
                  least_share: float = LEAST_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, phrases, blocks``: where phrases begin, and where licence texts do, with their share."""
    index = LicenseIndex(phrases, templates, least_share)
    index.order(word_counts(docs, index.known, text_col))
    known = pa.array(index.known, pa.large_string())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, begins = split_words(batch.column("text"))
            codes = _codes(words, known)
            doc_of = np.repeat(np.arange(batch.num_rows), np.diff(begins))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(begins)),
                 _lists(index.find_phrases(codes, doc_of), begins, PHRASE_TYPE),
                 _lists(index.find_blocks(codes, doc_of), begins, BLOCK_TYPE)],
                ["doc_id", "n_words", "phrases", "blocks"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")
