"""The prefix tree of conversations: which beginnings they share, and how many words sharing saves.

Every turn becomes a 128-bit id. Conversations are dealt over shards by ranges of their id
sequences, so those with a common beginning stand side by side. A shard lays its ids out as
padded matrices and sorts the rows; a node of the tree starts where a row differs from the one
above at its depth or before. One ``reduceat`` then adds up the nodes of all depths.

Only nodes on the first and the last row of a shard can go on in other shards. Of these the shard
hands on what it has, as two rows of partial sums, and a few hundred shards at a time are merged
the same way until one group is left. So no node, however many conversations share it, brings
its rows into one task. What must fit into a task is a single conversation's ids, 24 bytes a turn.

Defined cases: null roles and texts count as empty; turns are ordered by turn (null first), role
and text; repeated rows are repeated turns; a conversation without turns belongs to the root
alone; rows without a conversation id are left out; no conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import MIX, mix
from fleetpulse.operators.joins import broadcast_if_small
from fleetpulse.session import work_table

SHARD_TURNS = 500_000
MERGED_SHARDS = 256
BLOCK = 16  # columns of a matrix; longer conversations take several

# What a row knows at each of its depths: the turn, and sums over the node's part that is complete.
CELL = ("hi", "lo", "words", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
KEY = "struct<a:bigint,b:bigint>"
SCHEMA = ("shard bigint, conv_id bigint, depth bigint, parent_conv_id bigint, "
          + ", ".join(f"{c} bigint" for c in COUNTS)
          + f", ends_sha256 string, key {KEY}, parent_key {KEY}, member_ids string, "
          f"edge array<struct<{','.join(f'{c}:bigint' for c in CELL)}>>")
KEY_TYPE = pa.struct([("a", pa.int64()), ("b", pa.int64())])
EDGE_TYPE = pa.list_(pa.struct([(c, pa.int64()) for c in CELL]))
ARROW_SCHEMA = pa.schema(
    [(c, pa.int64()) for c in ("shard", "conv_id", "depth", "parent_conv_id", *COUNTS)]
    + [("ends_sha256", pa.string()), ("key", KEY_TYPE), ("parent_key", KEY_TYPE), ("member_ids", pa.string()), ("edge", EDGE_TYPE)])

sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()


def conversation_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as a 128-bit id and a count of words."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), F.struct(F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text")).alias("row"))
    turn = lambda r: F.struct(F.xxhash64(r["role"], r["text"]).alias("hi"), F.xxhash64(r["text"], r["role"]).alias("lo"),
                              F.regexp_count(r["text"], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")) \
        .select("conv_id", F.transform("rows", turn).alias("turns"))


def _matrix(ids: np.ndarray, begins: np.ndarray, rows: np.ndarray, at: int) -> np.ndarray:
    """The rows' ids from column ``at`` on, padded with zeros."""
    cells = begins[rows][:, None] + at + np.arange(BLOCK)
    return np.where(cells < begins[rows + 1][:, None], ids[np.minimum(cells, len(ids) - 1)], 0)


def _sorted_rows(ids: np.ndarray, begins: np.ndarray, conv_ids: np.ndarray) -> np.ndarray:
    """Rows by their ids, then by conversation. Only rows that are equal so far go on to the next columns."""
    place, tied, at = np.zeros(len(conv_ids), np.int64), np.arange(len(conv_ids)), 0
    while len(tied) and at < np.diff(begins)[tied].max():
        matrix = _matrix(ids, begins, tied, at)
        order = np.lexsort((*matrix.T[::-1], place[tied]))
        tied, matrix = tied[order], matrix[order]
        before = place[tied]
        new = np.concatenate([[True], (before[1:] != before[:-1]) | (matrix[1:] != matrix[:-1]).any(axis=1)])
        place[tied] = before + np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0)) - np.searchsorted(before, before)
        tied = tied[~(new & np.append(new[1:], True))]
        at += BLOCK
    return np.lexsort((conv_ids, place))


def _shared_depth(ids: np.ndarray, begins: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many ids each sorted row has in common with the row above."""
    shared, rows, at = np.zeros(len(order), np.int64), np.arange(1, len(order)), 0
    while len(rows):
        above, here = (_matrix(ids, begins, order[r], at) for r in (rows - 1, rows))
        changed = np.logical_or.accumulate((above != here) | (here == 0), axis=1)
        same = BLOCK - changed.sum(axis=1)
        shared[rows] += same
        rows, at = rows[same == BLOCK], at + BLOCK
    return shared


def _numbered(hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
    """The ids as numbers from 1 in the same order."""
    order = np.lexsort((lo, hi))
    numbers = np.empty(len(hi), np.int64)
    numbers[order] = np.cumsum(np.concatenate([[True], (np.diff(hi[order]) != 0) | (np.diff(lo[order]) != 0)]))
    return numbers


def _table(rows: int, **columns) -> pa.Table:
    """A table of the shard schema, with nulls in the columns that aren't given."""
    return pa.Table.from_arrays([columns[f.name] if f.name in columns else pa.nulls(rows, f.type) for f in ARROW_SCHEMA], schema=ARROW_SCHEMA)


def shard_nodes(cells: dict[str, np.ndarray], begins: np.ndarray, members: np.ndarray | None, shard: int,
                is_last: bool) -> Iterator[pa.Table]:
    """Nodes that are complete within the shard, then what is known of those at its edges.

    ``cells`` holds the rows one behind the other, each from the root down; ``members`` are the
    rows' conversations, or None for partial sums. The ``is_last`` merge has no edges.
    """
    rows = len(begins) - 1
    ids = _numbered(cells["hi"], cells["lo"])
    order = _sorted_rows(ids, begins, np.zeros(rows, np.int64) if members is None else members)
    shared = _shared_depth(ids, begins, order)
    lengths = np.diff(begins)[order]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    row = np.repeat(np.arange(rows), lengths)
    depth = np.arange(len(row)) - offsets[row]
    cells = {name: values[begins[order][row] + depth] for name, values in cells.items()}

    # Nodes in order of depth, so that the members of each stand side by side.
    starts = depth >= shared[row]
    by_depth = np.argsort(depth, kind="stable")
    first = np.flatnonzero(starts[by_depth])
    cell = by_depth[first]
    node_of = np.empty(len(row), np.int64)
    node_of[by_depth] = np.cumsum(starts[by_depth]) - 1
    last_row = row[by_depth[np.append(first[1:], len(row)) - 1]]
    parent = np.where(depth[cell] > 0, node_of[cell - 1], -1)
    below = parent >= 0
    total = {c: np.add.reduceat(cells[c][by_depth], first) for c in COUNTS}
    smallest = np.minimum.reduceat(cells["conv_id"][by_depth], first)
    children = total["n_children"] + np.bincount(parent[below], minlength=len(cell))

    # A node's subtree is a run of the nodes in row order, from itself to its last row's end.
    before = np.concatenate([[0], np.cumsum(starts)])
    in_rows = node_of[starts]

    def subtree(own: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(own[in_rows])])
        return sums[before[offsets[last_row + 1]]] - sums[before[cell]]

    leaves = subtree(total["n_leaves"] + (children == 0))
    saved = subtree(total["saved_tokens"] + (total["n_convs"] - 1) * cells["words"][cell])

    def path_key(turn: np.ndarray) -> np.ndarray:
        mixed = mix(turn.view(np.uint64) + depth.astype(np.uint64) * MIX)
        sums = np.cumsum(mixed)
        return (sums - (sums - mixed)[offsets[row]])[cell].view(np.int64)

    at_edge = np.zeros(len(cell), bool) if is_last else (row[cell] == 0) | (last_row == rows - 1)
    keys = [path_key(cells["hi"]), path_key(cells["lo"])]
    key = lambda nodes, missing=None: pa.StructArray.from_arrays([pa.array(k[nodes]) for k in keys], fields=list(KEY_TYPE),
                                                                 mask=None if missing is None else pa.array(missing))
    same = lambda value, count: pa.array(np.full(count, value, np.int64))

    hashes = np.full(len(cell), sha256(""), object)
    if members is not None:
        end = node_of[offsets[1:] - 1]
        cuts = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1]]))
        names = pa.ListArray.from_arrays(pa.array(np.append(cuts, rows), pa.int32()), pa.array(members[order]).cast(pa.string()))
        joined, end = pc.binary_join(names, ","), end[cuts]
        cut_short = at_edge[end]
        yield _table(int(cut_short.sum()), shard=same(shard, int(cut_short.sum())), key=key(end[cut_short]), member_ids=joined.filter(pa.array(cut_short)))
        hashes[end[~cut_short]] = [sha256(text) for text in joined.filter(pa.array(~cut_short)).to_pylist()]

    done = np.flatnonzero(~at_edge)
    above = parent[done]
    known = (above >= 0) & ~at_edge[above]
    yield _table(
        len(done), shard=same(shard, len(done)), conv_id=pa.array(smallest[done]), depth=pa.array(depth[cell][done]),
        parent_conv_id=pa.array(smallest[above], mask=~known), n_convs=pa.array(total["n_convs"][done]),
        n_children=pa.array(children[done]), n_leaves=pa.array(leaves[done]), saved_tokens=pa.array(saved[done]),
        ends_sha256=pa.array(hashes[done], pa.string()) if members is not None else pa.nulls(len(done), pa.string()),
        key=key(done) if members is None else pa.nulls(len(done), KEY_TYPE), parent_key=key(above, known | (above < 0)))

    if not is_last:
        inside = below & ~at_edge
        inside[inside] = at_edge[parent[inside]]
        known_part = {"n_convs": total["n_convs"], "n_children": np.bincount(parent[inside], minlength=len(cell)) + total["n_children"]}
        for name, values in (("n_leaves", leaves), ("saved_tokens", saved)):
            known_part[name] = total[name].copy()
            np.add.at(known_part[name], parent[inside], values[inside])
        edges = []
        for edge in {0, rows - 1}:
            path = node_of[offsets[edge]:offsets[edge + 1]]
            again = (row[cell][path] == 0) & (edge > 0)  # told with the first row already
            turns = {c: cells[c][offsets[edge]:offsets[edge + 1]] for c in ("hi", "lo", "words")}
            turns |= {"conv_id": smallest[path]} | {c: np.where(again, 0, known_part[c][path]) for c in COUNTS}
            edges.append(pa.ListArray.from_arrays(pa.array([0, len(path)], pa.int32()), pa.StructArray.from_arrays(
                [pa.array(turns[c]) for c in CELL], fields=list(EDGE_TYPE.value_type))))
        yield _table(len(edges), shard=same(shard, len(edges)), edge=pa.concat_arrays(edges))


def _flat(lists: pa.ListArray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The fields of a column of lists of structs, and where each row begins."""
    fields = lists.flatten()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return {f.name: fields.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(fields.type)}, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [batch for batch in batches if batch.num_rows]
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        cells, begins = _flat(table.column("path").chunk(0))
        members = table.column("conv_id").to_numpy()
        zeros = np.zeros(begins[-1], np.int64)
        cells |= {"n_convs": zeros + 1, "conv_id": np.repeat(members, np.diff(begins)), "n_children": zeros, "n_leaves": zeros, "saved_tokens": zeros}
        for part in shard_nodes(cells, begins, members, TaskContext.get().partitionId(), False):
            yield from part.to_batches(max_chunksize=100_000)


def _member_hashes(pieces: DataFrame) -> DataFrame:
    """``key, ends``: the hash of each node's member ids, whose pieces are read in order and never joined up."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        result = lambda: pa.RecordBatch.from_arrays([pa.array([current], KEY_TYPE), pa.array([running.hexdigest()])], ["key", "ends"])
        for batch in batches:
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("member_ids").to_pylist()):
                if key != current:
                    if running:
                        yield result()
                    current, running = key, hashlib.sha256(ids.encode())
                else:
                    running.update(f",{ids}".encode())
        if running:
            yield result()

    return pieces.select("key", "shard", "member_ids").repartition("key").sortWithinPartitions("key", "shard") \
        .mapInArrow(digest, f"key {KEY}, ends string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node, for the ``conv_id, turns`` of ``conversation_turns``, each conversation once.

    ``conv_id`` is the smallest conversation that begins so and names the node together with
    ``depth``. ``n_convs`` begin so, ``n_children`` and ``n_leaves`` count nodes below, and
    ``saved_tokens`` the words that storing the subtree's turns once saves. ``ends_sha256`` is
    the hash of the ids of the conversations that end here, in rising order.
    """
    spark = conversations.sparkSession
    root = F.array(F.struct(*[F.lit(0).cast("long").alias(c) for c in ("hi", "lo", "words")]))
    paths = work_table(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.concat(root, "turns").alias("path")), "conversations")
    turns = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // SHARD_TURNS))
    dealt = paths.repartitionByRange(shards, "path", "conv_id")
    first = work_table(dealt.mapInArrow(_first_round, SCHEMA), "shard-nodes")

    edges, merged = first, []
    while True:
        is_last = shards <= MERGED_SHARDS

        def merge(key: tuple, table: pa.Table) -> pa.Table:
            cells, begins = _flat(table.column("edge").combine_chunks())
            return pa.concat_tables(shard_nodes(cells, begins, None, key[0].as_py(), is_last))

        group = F.floor(F.col("shard") / MERGED_SHARDS).alias("group")
        rows = edges.filter(F.col("edge").isNotNull()).select(group, "edge")
        edges = work_table(rows.groupBy("group").applyInArrow(merge, SCHEMA), "merged-nodes")
        merged.append(edges)
        shards = -(-shards // MERGED_SHARDS)
        if is_last:
            break

    is_node = F.col("depth").isNotNull()
    shared = merged[0].filter(is_node)
    for more in merged[1:]:
        shared = shared.unionByName(more.filter(is_node))
    hashes = _member_hashes(first.filter(F.col("member_ids").isNotNull()))
    shared = work_table(shared.join(hashes, "key", "left")
                        .withColumn("ends_sha256", F.coalesce("ends", F.lit(sha256("")))).drop("ends"), "shared-nodes")
    parents = broadcast_if_small(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found")))
    return first.filter(is_node).unionByName(shared).join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")
