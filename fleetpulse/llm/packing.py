"""Best-fit packing of documents into training sequences, with conflicts.

A sequence (bin) holds ``capacity`` characters. Longer documents are cut into full sequences
and a rest. Pieces are packed from the longest to the shortest, each into the tightest bin that
has room and no conflict: no two documents of one duplicate cluster, and at most
``SOURCE_LIMIT`` pieces of one source. Bins are kept by the room they have left, and carry a
bitmap of their clusters and bitmaps of their sources; the search goes on from one amount of
room to the next larger one until a bin fits. Bitmap slots are hashed: two clusters may share
one, which can only keep documents apart.

Pieces are dealt by hash into lots of about ``LOT``, each packed by itself. So every lot has
pieces of all sizes, short ones fill the gaps that long ones leave at any size of the corpus,
and no source or cluster gathers in one task. Texts don't move: a bin lists which characters
of which documents it holds.

Defined cases: null and empty texts take no room and are in no bin; a null source or cluster
never conflicts; repeated rows are packed each; ties go by id. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import work_table

CAPACITY = 16_384
SOURCE_LIMIT = 4
LOT = 50_000
SLOTS = 512


class OpenBins:
    """Bins by the room they have left. ``sizes`` has a bit for every amount of room that some bin has."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.by_room: dict[int, dict[int, None]] = {}
        self.sizes = 0
        self.clusters: list[int] = []
        self.sources: list[list[int]] = []
        self.pieces: list[list[int]] = []
        self.last: tuple | None = None
        self.resume = 0

    def _put(self, number: int, room: int) -> None:
        self.by_room.setdefault(room, {})[number] = None
        self.sizes |= 1 << room

    def _take(self, number: int, room: int) -> None:
        del self.by_room[room][number]
        if not self.by_room[room]:
            del self.by_room[room]
            self.sizes &= ~(1 << room)

    def add(self, piece: int, size: int, source: int, cluster: int) -> None:
        """``source`` and ``cluster`` are single bits, or 0 for none."""
        # Like pieces conflict with all that the search for the last one passed over.
        room = self.resume if cluster and self.last == (size, source, cluster) else size
        while rest := self.sizes >> room:
            room += (rest & -rest).bit_length() - 1
            for number in self.by_room[room]:
                if not self.clusters[number] & cluster and not self.sources[number][-1] & source:
                    self._take(number, room)
                    self._fill(number, room, piece, size, source, cluster)
                    return
            room += 1
        self.clusters.append(0)
        self.sources.append([0] * SOURCE_LIMIT)
        self.pieces.append([])
        self._fill(len(self.pieces) - 1, self.capacity, piece, size, source, cluster)

    def _fill(self, number: int, room: int, piece: int, size: int, source: int, cluster: int) -> None:
        self.last, self.resume = (size, source, cluster), room
        self.pieces[number].append(piece)
        self.clusters[number] |= cluster
        for level, seen in enumerate(self.sources[number]):  # level k: sources with more than k pieces here
            if not seen & source:
                self.sources[number][level] |= source
                break
        if room > size:
            self._put(number, room - size)


def pack(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", cluster: Column | None = None) -> DataFrame:
    """``bin_id, used, pieces``: each piece is ``doc_id, start, size`` in characters, in packing order.

    ``cluster`` tells duplicates apart by any value; by default equal texts are a cluster.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slot = lambda value: F.when(value.isNotNull(), F.pmod(F.xxhash64(value), F.lit(SLOTS))).otherwise(-1).cast("int")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("size"), slot(F.col(source_col)).alias("source"),
                       slot(text if cluster is None else cluster).alias("cluster")).where("size > 0")
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(capacity))
    rows = (rows.withColumn("start", F.explode(starts))
            .withColumn("size", F.least(F.lit(capacity), F.col("size") - F.col("start"))))
    rows = work_table(rows, "pieces")
    lots = max(-(-rows.count() // LOT), 1)
    tasks = min(lots, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = (rows.withColumn("lot", F.pmod(F.xxhash64("doc_id", "start", "size", "cluster"), F.lit(lots)).cast("int"))
            .repartitionById(tasks, F.pmod("lot", F.lit(tasks))).sortWithinPartitions("lot", F.desc("size"), "cluster", "source", "doc_id", "start"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, part = 0, TaskContext.get().partitionId()

        def packed(lot: pa.Table) -> pa.RecordBatch:
            bins = OpenBins(capacity)
            bit = lambda slot: 1 << slot if slot >= 0 else 0
            for piece, (size, source, cluster) in enumerate(zip(*(lot[c].to_pylist() for c in ("size", "source", "cluster")))):
                bins.add(piece, size, bit(source), bit(cluster))
            order = pa.array([p for pieces in bins.pieces for p in pieces], pa.int64())
            ends = [0]
            for pieces in bins.pieces:
                ends.append(ends[-1] + len(pieces))
            chosen = lot.select(["doc_id", "start", "size"]).take(order).combine_chunks()
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [chosen[c].combine_chunks() for c in chosen.column_names], chosen.column_names))
            sizes = lot["size"].to_pylist()
            return pa.RecordBatch.from_arrays(
                [pa.array([(part << 40) + made + i for i in range(len(bins.pieces))], pa.int64()),
                 pa.array([sum(sizes[p] for p in pieces) for pieces in bins.pieces], pa.int32()), listed], ["bin_id", "used", "pieces"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            lot = batch.column("lot").to_numpy()
            starts = np.flatnonzero(np.diff(lot, prepend=-1))
            for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(lot)]):
                if held and held[-1].column("lot")[0].as_py() != lot[start]:
                    done = packed(pa.Table.from_batches(held))
                    made, held = made + done.num_rows, []
                    yield done
                held.append(batch.slice(start, stop - start))
        if held:
            yield packed(pa.Table.from_batches(held))

    return rows.mapInArrow(fill, f"bin_id long, used int, pieces array<struct<doc_id:{kind},start:int,size:int>>")


def pack_texts(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """``bin_id, used, pieces`` with the text of each piece: ``doc_id, row, start, size, text``.

    ``row`` numbers the rows of ``docs``, since ids may repeat or be missing. The pieces of a row,
    in order of ``start``, joined up are its text. ``docs`` is read twice and must be a stored
    table, whose rows keep their places.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    packed = pack(rows, capacity, "row").select("bin_id", "used", F.posexplode("pieces").alias("place", "piece")) \
        .select("bin_id", "used", "place", F.col("piece.doc_id").alias("row"), "piece.start", "piece.size")
    text = F.substring("text", F.col("start") + 1, F.col("size"))
    piece = F.struct("place", "doc_id", "row", "start", "size", text.alias("text"))
    return packed.join(rows.select("row", "doc_id", "text").hint("merge"), "row").groupBy("bin_id", "used") \
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces")) \
        .select("bin_id", "used", F.transform("pieces", lambda p: p.dropFields("place")).alias("pieces"))
