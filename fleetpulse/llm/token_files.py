"""Token-id files: grammar-compressed, in document order, and readable at random.

Documents are sorted by id and tokenized in the task that writes them. Each task cuts its run
of documents into shards. A shard is compressed by Re-Pair: frequent neighbouring symbols are
replaced by a new symbol, again and again, and the rules are stored with the shard, each with
the number of ids it stands for. These lengths tell where any id lies among the symbols, so a
reader expands the symbols it wants alone. No rule spans two documents.

A token folder holds two Parquet tables, which any store that Spark writes to can keep:

* ``shards``: ``part, shard, first_token`` (ids before it in its part), ``first_doc, last_doc``
  (for pruning), ``doc_ids``, ``doc_symbols`` (symbols of each document), ``n_tokens``,
  ``symbols`` and ``rules`` (left symbol, right symbol and length of each; little-endian unsigned
  32-bit integers, or 16-bit symbols where ``wide`` is false)
* ``parts``: ``part, part_start``: ids before each part in the whole corpus

Defined cases: a null text counts as empty and is written as the end id alone; repeated ids
are kept, in the order of their texts; null ids come first; an empty table gives empty tables.
Only the id and text columns are read.
"""

from __future__ import annotations

import sys
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetpulse.llm.words import pieces

SHARD_TOKENS = 1_000_000
ROUNDS = 6
RULES_A_ROUND = 2048
LEAST_COUNT = 8
CACHED_WORDS = 2_000_000


class ByteLetters(dict):
    """For ``str.translate``: each character as the letters that stand for its bytes in a byte-level vocabulary."""

    level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = "".join(piece for piece, _ in self.level.pre_tokenize_str(chr(code)))
        return self[code]


def letters_with_marks(definition: str) -> str:
    """Letters whose normal form ends in a mark, which the tokenizer joins with punctuation behind it."""
    letters = [c for c in map(chr, range(128, sys.maxunicode + 1)) if c.isalpha()]
    normalizer = Tokenizer.from_str(definition).normalizer
    normal = normalizer.normalize_str(" ".join(letters)).split(" ") if normalizer else letters
    return "".join(c for c, n in zip(letters, normal, strict=True) if unicodedata.category(n[-1])[0] == "M")


class WordEncoder:
    """Ids of whole texts, by encoding each distinct word once.

    The tokenizer must treat ASCII white space as a border that no token crosses and that
    leaves no token itself. Known words are kept by a 128-bit hash, up to ``CACHED_WORDS``.

    For lower-casing byte-level vocabularies that part letters from punctuation, which is
    tried out on ``PROBES``, words of letters alone go straight to the tokenizer's model. ``joined``
    is the result of ``letters_with_marks``, for many encoders of one tokenizer.
    """

    PROBES = ("The", "anthropological", "Größe", "été", "ñandú", "Война")

    def __init__(self, definition: str, joined: str | None = None) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = ByteLetters()
        whole = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.parted = all(whole(w) == self._letters_only(w) and whole(w + ".,") == whole(w) + whole(".,") for w in self.PROBES)
        self.word_end = rf"([^\P{{L}}{letters_with_marks(definition) if joined is None else joined}])([!#$%&)*,.:;?]+)(\s|$)"
        self.forget()

    def forget(self) -> None:
        self.first = np.zeros(0, np.uint64)  # sorted
        self.second = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _letters_only(self, word: str) -> list[int] | None:
        """Ids of a word of letters; None where case or composition needs the tokenizer's own rules."""
        low = word.lower()
        if not low.isalpha():
            return None
        if not low.isascii():
            if "Σ" in word or not unicodedata.is_normalized("NFC", word):
                return None
            low = low.translate(self.letters)
        return [token.id for token in self.model.tokenize(low)]

    def _encode_word(self, word: str) -> list[int]:
        ids = self._letters_only(word) if self.parted else None
        return self.tokenizer.encode(word, add_special_tokens=False).ids if ids is None else ids

    def _learn(self, words: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
        encoded = [self._encode_word(word) for word in words]
        counts = np.fromiter(map(len, encoded), np.int32, len(encoded))
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32)])
        first = np.concatenate([self.first, first])
        order = np.argsort(first, kind="stable")
        self.first, self.second = first[order], np.concatenate([self.second, second])[order]
        self.begin = np.concatenate([self.begin, begins])[order]
        self.count = np.concatenate([self.count, counts])[order]

    def _find(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.first):
            return np.zeros(len(first), np.int64), np.zeros(len(first), bool)
        at = np.minimum(np.searchsorted(self.first, first), len(self.first) - 1)
        return at, (self.first[at] == first) & (self.second[at] == second)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one more entry at the end)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.parted:  # punctuation behind a word becomes a word of its own
            texts = pc.replace_substring_regex(texts, self.word_end, r"\1 \2\3")
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False)
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        first = pd.util.hash_array(words, categorize=False)
        second = pd.util.hash_array(words, categorize=False, hash_key="fedcba9876543210")
        at, known = self._find(first, second)
        if not known.all():
            if len(self.first) > CACHED_WORDS:
                self.forget()
                known[:] = False
            self._learn(words[~known], first[~known], second[~known])
            at, known = self._find(first, second)
            if not known.all():
                raise ValueError("two words have the same 64-bit hash")
        codes = at[coded.indices.to_numpy()]
        counts = self.count[codes]
        ends = np.cumsum(counts, dtype=np.int64)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begin[codes] - ends + counts, counts)]
        return ids, np.concatenate([[0], ends])[lists.offsets.to_numpy()]


@lru_cache(maxsize=1)
def word_encoder(definition: str, joined: str) -> WordEncoder:
    """The encoder of this process, so that a task knows the words of the tasks before it."""
    return WordEncoder(definition, joined)


def _ranks(members: np.ndarray, top: int) -> tuple[int, np.ndarray]:
    """How many different members there are, and for every symbol its place among them from 1, or 0."""
    used = np.flatnonzero(np.bincount(members, minlength=top))
    ranks = np.zeros(top, np.int32)
    ranks[used] = np.arange(1, len(used) + 1)
    return len(used), ranks


def compress(ids: np.ndarray, ends: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: symbols, where each document ends among them, and the pair and length behind each new symbol.

    Each round replaces the most frequent pairs at once; where two of them overlap, the left
    one wins. ``ends`` are the positions behind each document's last id.
    """
    symbols, rules = ids.astype(np.int64), []
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    top, lengths = vocabulary, np.ones(vocabulary, np.int64)
    room = max(1 << 16, vocabulary) - vocabulary if vocabulary <= 1 << 16 else ROUNDS * RULES_A_ROUND
    for _ in range(ROUNDS):
        pairs = np.where(last[:-1], -1, symbols[:-1] << 32 | symbols[1:])
        ordered = np.sort(pairs)
        begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
        counts = np.diff(np.append(begin, len(ordered)))
        frequent = np.flatnonzero((counts >= LEAST_COUNT) & (ordered[begin] >= 0))
        if len(frequent) > (limit := min(RULES_A_ROUND, room - (top - vocabulary))):
            frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:limit]]
        if not len(frequent):
            break
        chosen = np.sort(ordered[begin[frequent]])
        # Rule of each chosen pair, in a table over the symbols that occur on its left and right.
        left, left_rank = _ranks(chosen >> 32, top)
        right, right_rank = _ranks(chosen & 0xFFFFFFFF, top)
        table = np.full((left + 1) * (right + 1), -1, np.int32)
        table[left_rank[chosen >> 32] * (right + 1) + right_rank[chosen & 0xFFFFFFFF]] = np.arange(len(chosen))
        rule = table[left_rank[symbols[:-1]] * (right + 1) + right_rank[symbols[1:]]]
        at = np.flatnonzero((rule >= 0) & ~last[:-1])
        rule = rule[at]
        # In a run of overlapping hits every other one is taken, from the left.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - run) % 2 == 0
        at, rule = at[taken], rule[taken]
        symbols[at] = top + rule
        last[at] = last[at + 1]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, last = symbols[stay], last[stay]
        length = lengths[chosen >> 32] + lengths[chosen & 0xFFFFFFFF]
        rules.append(np.stack([chosen >> 32, chosen & 0xFFFFFFFF, length], 1))
        lengths = np.concatenate([lengths, length])
        top += len(chosen)
    return symbols, np.flatnonzero(last) + 1, np.concatenate(rules) if rules else np.zeros((0, 3), np.int64)


def id_ends(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids there are up to and with each symbol, from the stored lengths alone."""
    return np.cumsum(np.concatenate([np.ones(vocabulary, np.int64), rules[:, 2]])[symbols])


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids behind ``symbols``: all rules give way to their pairs, until only ids are left."""
    symbols = symbols.astype(np.int32)
    while len(ruled := np.flatnonzero(symbols >= vocabulary)):
        pairs = rules[symbols[ruled] - vocabulary]
        widths = np.ones(len(symbols), np.int8)
        widths[ruled] = 2
        symbols = np.repeat(symbols, widths)
        left = ruled + np.arange(len(ruled))  # every pair before moved it on by one
        symbols[left], symbols[left + 1] = pairs[:, 0], pairs[:, 1]
    return symbols.astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every text and write the token folder ``path``, which must not exist.

    ``definition`` is the tokenizer's JSON. ``end_id`` is appended to each document.
    """
    vocabulary = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    wide = vocabulary > 1 << 16
    joined = letters_with_marks(definition)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"part int, shard int, first_token long, n_tokens long, first_doc {kind}, last_doc {kind}, "
              f"doc_ids array<{kind}>, doc_symbols array<int>, wide boolean, symbols binary, rules binary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(definition, joined), TaskContext.get().partitionId()
        shard = written = waiting = 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            ids = np.concatenate([h[1] for h in held])
            sizes = np.concatenate([h[2] for h in held])
            doc_ids = pa.concat_arrays([h[0] for h in held])
            symbols, ends, rules = compress(ids, np.cumsum(sizes), vocabulary)
            one = lambda value, kind: pa.array([value], kind)
            return pa.RecordBatch.from_arrays([
                one(part, pa.int32()), one(shard, pa.int32()), one(written, pa.int64()), one(len(ids), pa.int64()),
                doc_ids.slice(0, 1), doc_ids.slice(len(doc_ids) - 1, 1),
                pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                one(np.diff(ends, prepend=0).tolist(), pa.list_(pa.int32())), one(wide, pa.bool_()),
                one(symbols.astype("<u4" if wide else "<u2").tobytes(), pa.binary()),
                one(rules.astype("<u4").tobytes(), pa.binary())], [f.split()[0] for f in schema.split(", ")])

        for batch in pieces(batches):
            ids, begins = encoder.encode(batch.column("text"))
            held.append((batch.column("doc_id"), np.insert(ids, begins[1:], end_id), np.diff(begins) + 1))
            waiting += len(held[-1][1])
            if waiting >= SHARD_TOKENS:
                yield flush()
                shard, written, waiting, held = shard + 1, written + waiting, 0, []
        if held:
            yield flush()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, schema).write.parquet(f"{path}/shards")

    spark = docs.sparkSession
    totals = spark.read.schema(schema).parquet(f"{path}/shards").groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    start, parts = 0, []  # one entry for each task that wrote
    for part, n in sorted(totals):
        parts.append((part, start))
        start += n
    spark.createDataFrame(parts, "part int, part_start long").coalesce(1).write.parquet(f"{path}/parts")


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``start``, the ids of the whole corpus before each."""
    starts = F.broadcast(spark.read.schema("part int, part_start long").parquet(f"{path}/parts"))  # a row for each task that wrote
    return spark.read.parquet(f"{path}/shards").join(starts, "part").withColumn("start", F.col("part_start") + F.col("first_token"))


def _grammar(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules of one shard."""
    wide, symbols, rules = (batch.column(name)[row].as_py() for name in ("wide", "symbols", "rules"))
    return np.frombuffer(symbols, "<u4" if wide else "<u2"), np.frombuffer(rules, "<u4").reshape(-1, 3).astype(np.int64)


def read_token_files(spark: SparkSession, path: str, definition: str, end_id: int = 2,
                     only: tuple | None = None, ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids``, decoded from the token folder.

    ``start`` counts the ids of all documents before. ``only`` is a first and last document id;
    shards outside them are not read, and no other document is expanded.
    """
    vocabulary = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    shards = _shards(spark, path)
    if only:  # a shard that begins with missing ids has no first one
        shards = shards.where((F.col("last_doc") >= only[0]) & (F.col("first_doc").isNull() | (F.col("first_doc") <= only[1])))
    shards = shards.select("start", "doc_ids", "doc_symbols", "wide", "symbols", "rules")
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                symbols, rules = _grammar(batch, i)
                doc_ids = batch.column("doc_ids").slice(i, 1).flatten()
                stops = np.concatenate([[0], np.cumsum(batch.column("doc_symbols").slice(i, 1).flatten().to_numpy())])
                bounds = np.concatenate([[0], id_ends(symbols, rules, vocabulary)])[stops]
                if only:  # documents are in order of their ids
                    low, high = (pa.scalar(value, doc_ids.type) for value in only)
                    wanted = pc.and_(pc.greater_equal(doc_ids, low), pc.less_equal(doc_ids, high)).fill_null(False)
                    wanted = np.flatnonzero(wanted.to_numpy(zero_copy_only=False))
                    if not len(wanted):
                        continue
                    doc_ids = doc_ids.slice(wanted[0], len(wanted))
                    stops, bounds = (ends[wanted[0]:wanted[-1] + 2] for ends in (stops, bounds))
                tokens = expand(symbols[stops[0]:stops[-1]], rules, vocabulary)
                places = bounds - bounds[0]
                crc = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(places, places[1:])]
                columns = [doc_ids, pa.array(bounds[:-1] + batch.column("start")[i].as_py()), pa.array(np.diff(bounds)),
                           pa.array(crc, pa.int64())]
                if ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(tokens.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

    return shards.mapInArrow(read, schema)


def read_token_range(spark: SparkSession, path: str, definition: str, first: int, last: int, end_id: int = 2) -> DataFrame:
    """``start, ids``: the corpus' ids from place ``first`` to before ``last``, as one run for each shard that holds some.

    So a training job can go on at any place of the corpus. Only files that hold the range are
    read, and only the symbols that cover it are expanded.
    """
    vocabulary = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    upto = lambda place: F.max(F.when(F.col("part_start") <= place, F.col("part")))
    parts = spark.read.schema("part int, part_start long").parquet(f"{path}/parts").agg(upto(first), upto(last - 1)).first()
    shards = _shards(spark, path).where(F.col("part").between(*parts) & (F.col("start") < last)
                                        & (F.col("start") + F.col("n_tokens") > first))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, start in enumerate(batch.column("start").to_pylist()):
                symbols, rules = _grammar(batch, i)
                ends = np.concatenate([[0], id_ends(symbols, rules, vocabulary)])
                low, high = max(first - start, 0), min(last - start, ends[-1])
                begin, end = np.searchsorted(ends, low, "right") - 1, np.searchsorted(ends, high)
                tokens = expand(symbols[begin:end], rules, vocabulary)[low - ends[begin]:high - ends[begin]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([start + low], pa.int64()), pa.array([tokens], pa.list_(pa.int32()))], ["start", "ids"])

    return shards.select("start", "wide", "symbols", "rules").mapInArrow(read, "start long, ids array<int>")
