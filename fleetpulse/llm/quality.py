"""Text quality: ordinal regression on graded ratings.

A cumulative-link model has one weight for each hashed text feature, shared by all grades, and
one threshold between each two neighbouring grades: P(grade <= k) = sigmoid(threshold_k - score).
It gives each text an expected grade and the probability of reaching a wanted grade, on which
documents are selected.

Features are the distinct words of a text, their first four and five letters (so inflected
forms share weights), its runs of punctuation, and coarse shares of repeated words,
punctuation and capitals.

Defined cases: a null text counts as empty and gets the score of the empty text; ratings
without a document, a grade or an id are not learnt from; repeated rows get equal results.
Without any rating to learn from, a model has no thresholds: its results are NULL, and it
rejects no document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import distinct, mix, text_pieces

BITS = 18
MOST_RATED = 12_000
ROW_BITS = np.uint64(BITS)
SLOT_MASK = np.uint64((1 << BITS) - 1)


@dataclass(frozen=True)
class OrdinalModel:
    """Weight of each hashed feature, and ordered thresholds between the grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray


def _slots(names: np.ndarray, salt: int) -> np.ndarray:
    return mix(pd.util.hash_array(names, categorize=False) + np.uint64(salt)) >> np.uint64(64 - BITS)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of all texts, and where each text's slots begin (one more entry at the end)."""
    n = len(texts)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    letters = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    capitals = pc.count_substring_regex(texts, r"\p{Lu}").to_numpy(zero_copy_only=False) / letters
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), r"([^\p{L}\p{M}\p{N}\s]+)", r" \1 ")
    lists = pc.ascii_split_whitespace(spaced)
    coded = lists.values.dictionary_encode()
    codes, names = coded.indices.to_numpy(), coded.dictionary
    row = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    counts = np.maximum(np.bincount(row, minlength=n), 1)

    marks = pc.match_substring_regex(names, r"^[^\p{L}\p{M}\p{N}]").to_numpy(zero_copy_only=False)
    again = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
    shares = (capitals, np.bincount(row[marks[codes]], minlength=n) / counts,
              np.bincount(row[1:][again], minlength=n) / counts)

    rows, slots = [], []
    for salt, part in enumerate((names, pc.utf8_slice_codeunits(names, 0, 4), pc.utf8_slice_codeunits(names, 0, 5))):
        rows.append(row)
        slots.append(_slots(part.to_numpy(zero_copy_only=False), salt)[codes] if len(names) else np.zeros(0, np.uint64))
    for salt, share in enumerate(shares):
        rows.append(np.arange(n))
        level = np.minimum((share * 20).astype(np.int64), 10)
        slots.append(mix((level + 100 * (salt + 1)).astype(np.uint64)) >> np.uint64(64 - BITS))
    keys = distinct((np.concatenate(rows).astype(np.uint64) << ROW_BITS) | np.concatenate(slots))
    return (keys & SLOT_MASK).astype(np.int32), np.searchsorted(keys >> ROW_BITS, np.arange(n + 1))


def _scores(weights: np.ndarray, slots: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum of weights over the fourth root of the feature count: long texts keep rare strong signs."""
    sums = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])
    counts = np.diff(begins)
    return (sums[begins[1:]] - sums[begins[:-1]]) / np.maximum(counts, 1) ** 0.25


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(slots: np.ndarray, begins: np.ndarray, grades: np.ndarray, epochs: int = 12,
          rate: float = 0.3, shrink: float = 1e-6, batch: int = 256) -> OrdinalModel:
    """Maximum likelihood by AdaGrad over shuffled batches; the result depends on its arguments alone."""
    levels = max(int(grades.max(initial=0)), 1)
    weights, seen = np.zeros(1 << BITS), np.full(1 << BITS, 1e-6)
    thresholds, moved = np.arange(levels) - (levels - 1) / 2, np.full(levels, 1e-6)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        shuffled = order.permutation(len(grades))
        for at in range(0, len(grades), batch):
            rows = shuffled[at:at + batch]
            counts = begins[rows + 1] - begins[rows]
            ends = np.cumsum(counts)
            row = np.repeat(np.arange(len(rows)), counts)
            used = slots[np.arange(ends[-1]) + np.repeat(begins[rows] - ends + counts, counts)]
            value = (np.maximum(counts, 1) ** -0.25)[row]
            score = np.bincount(row, weights[used] * value, minlength=len(rows))
            below = np.hstack([np.zeros((len(rows), 1)), _sigmoid(thresholds - score[:, None]), np.ones((len(rows), 1))])
            grade, each = grades[rows], np.arange(len(rows))
            high, low = below[each, grade + 1], below[each, grade]
            chance = np.maximum(high - low, 1e-9)
            up, down = high * (1 - high) / chance, low * (1 - low) / chance
            slope = np.bincount(used, (down - up)[row] * value, minlength=1 << BITS) / len(rows)
            hit = np.flatnonzero(slope)
            step = slope[hit] - shrink * weights[hit]
            seen[hit] += step ** 2
            weights[hit] += rate * step / np.sqrt(seen[hit])
            pull = (np.bincount(grade, up, minlength=levels + 1)[:levels]
                    - np.bincount(grade, down, minlength=levels + 1)[1:]) / len(rows)
            moved += pull ** 2
            thresholds = np.sort(thresholds + rate * pull / np.sqrt(moved))
    return OrdinalModel(weights.astype(np.float32), thresholds)


def fit(docs: DataFrame, ratings: DataFrame, most_rated: int = MOST_RATED,
        id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade") -> OrdinalModel:
    """Train on at most ``most_rated`` rated documents, picked by a hash of their id.

    Only their hashed features come to the driver: about 4 KB for a document of 500 words.
    """
    sample = (ratings.where(F.col(grade_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("doc_id"), F.col(grade_col).cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most_rated))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def features(batches):
        for batch in batches:
            for start, length in text_pieces(batch.column("text")):
                slots, begins = text_features(batch.column("text").slice(start, length))
                packed = [slots[a:b].tobytes() for a, b in zip(begins, begins[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, length), batch.column("grade").slice(start, length),
                     pa.array(packed, pa.binary())], ["doc_id", "grade", "slots"])

    joined = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "grade", "text")
    schema = f"doc_id {joined.schema['doc_id'].dataType.simpleString()}, grade int, slots binary"
    rows = joined.mapInArrow(features, schema).toArrow().sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    if not rows.num_rows:
        return OrdinalModel(np.zeros(1 << BITS, np.float32), np.zeros(0))
    packed = rows["slots"].to_pylist()
    begins = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int64)
    return train(np.frombuffer(b"".join(packed), np.int32), begins, rows["grade"].to_numpy().astype(np.int64))


def grade_text(model: OrdinalModel, wanted: int, text: Column) -> Column:
    """Struct of ``expected_grade`` and ``tail_probability``, the chance of a grade of ``wanted`` or more."""
    kind = pa.struct([("expected_grade", pa.float64()), ("tail_probability", pa.float64())])

    @F.arrow_udf("expected_grade double, tail_probability double")
    def grade(texts: pa.Array) -> pa.Array:
        if not len(model.thresholds):
            return pa.nulls(len(texts), kind)
        parts = []
        for start, length in text_pieces(texts):
            score = _scores(model.weights, *text_features(texts.slice(start, length)))
            reach = 1 - _sigmoid(model.thresholds - score[:, None])
            tail = reach[:, wanted - 1] if wanted <= reach.shape[1] else np.zeros(length)
            parts.append(pa.StructArray.from_arrays([pa.array(reach.sum(axis=1)), pa.array(tail)], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return grade(text)


def is_kept(tail_probability: Column, least: float = 0.5) -> Column:
    """Whether a chance is high enough; true if it isn't known."""
    return F.coalesce(tail_probability >= least, F.lit(True))


def keep_graded(docs: DataFrame, model: OrdinalModel, wanted: int, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` whose chance of a grade of ``wanted`` or more is at least ``least``."""
    return docs.where(is_kept(grade_text(model, wanted, F.col(text_col))["tail_probability"], least))
