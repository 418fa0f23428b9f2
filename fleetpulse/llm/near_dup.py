"""Near duplicates: an n-gram Jaccard join over a MinHash LSH forest.

Texts are sets of word shingles. A text's signature holds one row of MinHash values for each tree
of the forest. Sorted, the rows of a tree form a prefix trie: texts meet where they share a prefix,
and the more alike they are, the longer it is. A matched prefix may be shortened until pairs at
the threshold meet with the target recall, and that is where the join begins. Prefixes that very
many texts share keep more of their values: their texts meet again under longer prefixes, in more
trees, which make up for most of the lost chances. So pages of one template, alike but no near duplicates,
aren't all compared with each other.

Texts that meet are first compared by a short sketch of their signatures, and those that may be
near duplicates then exactly. Texts with the same shingles form a class and are compared once,
through one representative. Candidates are routed by connected component, so each text travels
once however many prefixes it shares. Large components are dealt out as pairs of blocks. Links
are counted inside the tasks; pairs are never written out.

Defined cases: a null text counts as empty; texts without words are copies of each other and
link to nothing else; texts of fewer words than a shingle have one shingle of all their words;
a similarity equal to the threshold is a link; repeated rows count as copies, and an id with
several texts is compared by one of them; rows without an id get no result. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import SHINGLE_WORDS, distinct, mix, pieces, shingle_hashes, word_hashes
from fleetpulse.operators.graph import connected_components
from fleetpulse.session import work_table

TREES = 24
FIRST_TREES = 16  # trees in which the shortest prefixes are matched
LONGEST_PREFIX = 8
RECALL = 0.999

# Under a prefix that more texts share, they are compared by longer prefixes instead.
CROWD = 200
SKETCH_VALUES = 4  # of each tree, one byte of each

# A component above either size is compared in pairs of blocks of about this size.
BLOCK_TEXTS = 600
BLOCK_SHINGLES = 1_000_000


def prefix_lengths(threshold: float, trees: int = FIRST_TREES, recall: float = RECALL,
                   longest: int = LONGEST_PREFIX) -> list[int]:
    """The prefix at which a pair of this similarity meets in some tree with the wanted chance, then the longer ones."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return [*range(length, longest, 2), longest]


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, class_a, class_b, shingles, signature, sketch``.

    The classes are a 128-bit hash of the shingles. The signature has ``LONGEST_PREFIX`` values of two bytes a tree.
    """
    random = np.random.default_rng(11)
    factors = random.integers(0, 2**63, TREES * LONGEST_PREFIX, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, class_a long, class_b long, shingles long, "
              "signature binary, sketch binary")

    def rows_of_bytes(values: np.ndarray) -> pa.Array:
        ends = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values[:1].nbytes)
        return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values, begins = shingle_hashes(*word_hashes(batch.column("text")), size)
            counts = np.diff(begins)
            filled = np.flatnonzero(counts)
            least = np.zeros((len(counts), len(factors)), np.uint16)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(salt)))]) for salt in (1, 2)]
            if len(filled):
                product = np.empty_like(values)
                for i, factor in enumerate(factors):
                    np.multiply(values, factor, out=product)
                    least[filled, i] = mix(np.minimum.reduceat(product, begins[filled])) & np.uint64(0xFFFF)
            short = least.reshape(len(counts), TREES, LONGEST_PREFIX)[:, :, :SKETCH_VALUES].astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array((s[begins[1:]] - s[begins[:-1]]).view(np.int64)) for s in sums),
                 pa.array(counts.astype(np.int64)), rows_of_bytes(least), rows_of_bytes(short.reshape(len(counts), -1))],
                ["doc_id", "class_a", "class_b", "shingles", "signature", "sketch"])

    return docs.mapInArrow(sign, schema)


def _runs(lists: pa.Array, most: int = 20_000) -> Iterator[pa.Array]:
    """The same lists, in runs of about ``most`` entries."""
    part = (lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()) // most
    for run in np.split(np.arange(len(lists)), np.flatnonzero(np.diff(part)) + 1):
        if len(run):
            yield lists.slice(run[0], len(run))


def sketch_links(met: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: links that connect the texts of each row's ``texts (rep, sketch)`` that may reach the threshold."""
    kind = met.schema["texts"].dataType.elementType["rep"].dataType.simpleString()
    values = TREES * SKETCH_VALUES
    # Four standard deviations below what a pair at the threshold has in common.
    least = values * threshold - 4 * (values * threshold * (1 - threshold)) ** 0.5

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (lists for batch in batches for lists in _runs(batch.column("texts"))):
            reps, sketches = texts.flatten().flatten()
            node = np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy()))
            sketch = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, values)
            ends = []
            for apart in range(1, int(np.bincount(node).max(initial=0))):
                one = np.flatnonzero(node[apart:] == node[:-apart])
                one = one[(sketch[one] == sketch[one + apart]).sum(axis=1) >= least]
                ends.append((one, one + apart))
            root = np.arange(len(node))
            if ends:
                one, other = (np.concatenate(side) for side in zip(*ends))
                while (root[one] != root[other]).any():
                    low = np.minimum(root[one], root[other])
                    for side in (root[one], root[other], one, other):
                        np.minimum.at(root, side, low)
                    root = root[root]
            linked = np.flatnonzero(root != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([reps.take(pa.array(root[linked])), reps.take(pa.array(linked))], ["a", "b"])

    return met.select("texts").mapInArrow(link, f"a {kind}, b {kind}")


def forest_links(classes: DataFrame, threshold: float) -> DataFrame:
    """``a, b``: links that connect all classes that may reach the threshold; ``classes`` has a ``rep`` for each."""
    lengths, found = prefix_lengths(threshold), []
    members = classes.where("shingles > 0").select("rep", "signature")
    for length in lengths:
        trees = F.sequence(F.lit(0), F.lit((FIRST_TREES if length == lengths[0] else TREES) - 1))
        prefix = lambda tree: F.xxhash64(tree, F.substring("signature", tree * 2 * LONGEST_PREFIX + 1, F.lit(2 * length)))
        labelled = members.select("rep", F.explode(F.transform(trees, prefix)).alias("label"))
        shared = labelled.groupBy("label").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
        shared = work_table(labelled.join(shared, "label"), "prefixes")
        met = (shared.where(F.col("n") <= CROWD).select("rep", "label").join(classes.select("rep", "sketch"), "rep")
               .groupBy("label").agg(F.collect_list(F.struct("rep", "sketch")).alias("texts")))
        found.append(sketch_links(met, threshold))
        crowded = shared.where(F.col("n") > CROWD)
        if crowded.isEmpty():
            break
        if length == lengths[-1]:  # as good as near already; each is linked to the first of them
            found.append(crowded.where("hub < rep").select(F.col("hub").alias("a"), F.col("rep").alias("b")))
        members = members.join(crowded.select("rep").distinct(), "rep", "left_semi")
    return reduce(DataFrame.unionByName, found).distinct()


def _overlaps(texts: list[np.ndarray]) -> np.ndarray:
    """Matrix of how many shingles each two sets share, built from the shingles that two or more sets have."""
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    _, column, spread = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    shared = spread[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    total = np.zeros((len(texts), len(texts)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((len(texts), min(4096, int(column[-1]) + 1 - first)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        total += part @ part.T
    return total


def block_links(texts: list[np.ndarray], weights: np.ndarray, first_block: np.ndarray, same_block: bool,
                threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Of each text: how many rows link to it, and a text of its linked group, the same for all in the group.

    Where two different blocks meet, only pairs across them count.
    """
    sizes = np.array([len(t) for t in texts], np.float64)
    shared = _overlaps(texts).astype(np.float64)
    linked = shared >= threshold * (sizes[:, None] + sizes[None] - shared) - 1e-6
    np.fill_diagonal(linked, False)
    if not same_block:
        linked &= first_block[:, None] != first_block[None]
    root = np.arange(len(texts))
    while True:  # smallest linked index, then the root of the root
        least = np.minimum(root, np.where(linked, root[None], len(texts)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return linked @ weights, root
        root = least


def compare_blocks(members: DataFrame, threshold: float, size: int) -> DataFrame:
    """``rep, links, root`` for every text of every pair of blocks; ``members`` come grouped in ``part``."""
    kind = members.schema["rep"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(rows: list[tuple]) -> pa.RecordBatch:
            weights = np.array([r[3] for r in rows], np.float64)
            block = np.array([r[4] for r in rows])
            _, low, high = rows[0][0]
            links, root = block_links([r[2] for r in rows], weights, block, low == high, threshold)
            reps = [r[1] for r in rows]
            return pa.RecordBatch.from_arrays(
                [pa.array(reps, out_type), pa.array(links.astype(np.int64)), pa.array([reps[i] for i in root], out_type)],
                ["rep", "links", "root"])

        rows: list[tuple] = []
        out_type = None
        for batch in pieces(batches):
            out_type = batch.schema.field("rep").type
            values, begins = shingle_hashes(*word_hashes(batch.column("text")), size)
            keys = zip(*(batch.column(c).to_pylist() for c in ("part", "low", "high")))
            for i, (key, rep, copies, block) in enumerate(zip(
                    keys, *(batch.column(c).to_pylist() for c in ("rep", "copies", "block")))):
                if rows and rows[0][0] != key:
                    yield results(rows)
                    rows = []
                if all(rep != r[1] for r in rows[-1:]):
                    rows.append((key, rep, distinct(values[begins[i]:begins[i + 1]]), copies, block))
        if rows:
            yield results(rows)

    return members.mapInArrow(compare, f"rep {kind}, links long, root {kind}")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = SHINGLE_WORDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, class_id, n_links, class_size``, one row per document.

    ``n_links`` counts the other documents of at least ``threshold`` similarity, copies included.
    ``class_id`` is the smallest id among all documents reached over such links.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = work_table(signatures(texts, size), "signatures")
    classes = work_table(signed.groupBy("class_a", "class_b").agg(
        F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
        *(F.first(c).alias(c) for c in ("shingles", "signature", "sketch"))), "classes")

    links = work_table(forest_links(classes, threshold), "candidates")
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    routes = connected_components(ends, links)

    parts = routes.select(F.col("node").alias("rep"), F.col("label").alias("part")).join(
        classes.select("rep", "copies", "shingles"), "rep")
    parts = work_table(parts, "parts")
    sizes = parts.groupBy("part").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    members = (parts.join(sizes, "part").withColumn("block", block)
               .join(texts.select(F.col("doc_id").alias("rep"), "text").hint("merge"), "rep")
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       "rep", "copies", "block", "text")
               .repartition("part", "low", "high").sortWithinPartitions("part", "low", "high", "rep"))
    compared = work_table(compare_blocks(members, threshold, size), "compared")

    rooted = connected_components(compared.select(F.col("rep").alias("node")).distinct(),
                                  compared.where("rep != root").select(F.col("rep").alias("a"), F.col("root").alias("b")).distinct())
    found = compared.groupBy("rep").agg(F.sum("links").alias("links")).join(
        rooted.select(F.col("node").alias("rep"), F.col("label").alias("class_id")), "rep")
    result = work_table(classes.join(found, "rep", "left").select(
        "class_a", "class_b", "copies", F.coalesce("class_id", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    return signed.select("doc_id", "class_a", "class_b").join(result, ["class_a", "class_b"]).select(
        "doc_id", "class_id", "n_links", F.col("copies").alias("class_size"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class, the one with the smallest id; rows without an id come last.

    Every row is compared by a stored key of its own, so ids may repeat or be missing.
    """
    rows = work_table(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "rows")
    row_id = F.col("row")[id_col]
    places = rows.select("key", F.struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), "key").alias("place"))
    classes = near_duplicates(rows.select("key", F.col("row")[text_col].alias("text")), threshold, id_col="key")
    kept = (classes.select(F.col("doc_id").alias("key"), "class_id").join(places.hint("merge"), "key")
            .groupBy("class_id").agg(F.min("place").alias("first")).select(F.col("first.key").alias("key")))
    return rows.join(kept.hint("merge"), "key", "left_semi").select("row.*")
