"""Words and word shingles of many texts at once, as flat arrays.

Words are split at ASCII white space, lower-cased, and lose everything but letters, marks and
digits. Their 64-bit hashes depend on the word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
BATCH_BYTES = 4 << 20


def text_pieces(texts: pa.Array, most_bytes: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of runs of about ``most_bytes``, so that memory doesn't depend on batch sizes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield int(start), int(stop - start)


def pieces(batches: Iterator[pa.RecordBatch], text_col: str = "text",
           most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text."""
    for batch in batches:
        for start, length in text_pieces(batch.column(text_col), most_bytes):
            yield batch.slice(start, length)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in rising order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def word_hashes(texts: pa.Array, keep_marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and where each text's words begin (one more entry at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lower = pc.utf8_lower(texts)
    if not keep_marks:
        lower = pc.replace_substring_regex(lower, r"[^\p{L}\p{M}\p{N}\s]+", "")
    lists = pc.ascii_split_whitespace(lower)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.dictionary_encode()
    # An empty string is what stands before leading or after trailing white space, not a word.
    known = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(known, categorize=False) if len(known) else np.zeros(0, np.uint64)
    codes = coded.indices.to_numpy()
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes] if len(known) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(real)])
    first = offsets[0] if len(offsets) else 0
    return hashes[codes[real]], before[offsets - first]


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and where each text's shingles begin.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(starts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            rolled = rolled * MIX + padded[k:k + len(words)]
        shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        begins = np.concatenate([[0], np.cumsum(shingles)])
        at = np.repeat(starts[:-1] - begins[:-1], shingles) + np.arange(begins[-1])
        result = rolled[at]
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            value = np.uint64(0)
            for word in words[starts[i]:starts[i + 1]]:
                value = value * MIX + word
            result[begins[i]] = value
        return mix(result), begins
