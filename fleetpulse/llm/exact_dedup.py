"""Exact deduplication against a persistent digest index.

Texts are equal when they are identical after deleting ASCII white space. Their SHA-256
digests live in a table that is bucketed and sorted by digest, so each new batch meets the
stored digests in a sort-merge anti-join that shuffles the batch only. What is new is appended
as a group of its own. Of digests that the index has, only the batch's best row and its number of
copies are appended; readers merge them within the buckets, without a shuffle. So any split of
the documents into batches gives the same groups.

Defined cases: a null text counts as empty, and all empty texts are equal; a null id is kept
as an id of its own and loses ties; repeated rows count as copies; an empty batch leaves the
index as it is. Only the id and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import work_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A digest held by more than one in this many rows is joined by broadcast: there can be at
# most this many such digests, whatever the size of the corpus.
HEAVY_SHARE = 1000


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_chars, digest``: code points of the text and SHA-256 of its normalised form."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).cast("long").alias("n_chars"),
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"))


def group_winners(digests: DataFrame) -> DataFrame:
    """``digest, best, copies``: ``best`` is the row that stays, the longest original text, then the smallest id."""
    best = F.struct((-F.col("n_chars")).alias("less_chars"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"))
    return digests.groupBy("digest").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("copies"))


def read_index(spark: SparkSession, table: str) -> DataFrame:
    """``digest, keep_id, group_size``, one row per digest over all batches."""
    return spark.table(table).groupBy("digest").agg(F.min("best")["id"].alias("keep_id"), F.sum("copies").alias("group_size"))


def append_batch(spark: SparkSession, digests: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Add a batch to the index, which is created when missing, and return the digests that were new.

    A batch must be added once. ``buckets`` is fixed when the table is created; about 1 GB of
    digests (20 million) a bucket is a good size.
    """
    winners = work_table(group_winners(digests), "batch-winners")
    new = winners
    if spark.catalog.tableExists(table):
        stored = spark.table(table).where("is_new").select("digest")
        new = work_table(winners.hint("merge").join(stored, "digest", "left_anti"), "new-digests")
    again = winners.join(new.select("digest"), "digest", "left_anti") if new is not winners else winners.limit(0)
    rows = new.withColumn("is_new", F.lit(True)).unionByName(again.withColumn("is_new", F.lit(False)))
    (rows.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table))
    return new.select("digest")


def resolve(spark: SparkSession, digests: DataFrame, table: str) -> DataFrame:
    """One row per document with the row that stays for it: ``doc_id, keep_id, group_size, kept, digest``.

    ``group_size`` counts the copies in all batches so far. Digests with very many copies
    are looked up by broadcast and spread by document, so no join task gets a whole group.
    """
    index = work_table(read_index(spark, table), "index")
    total = index.agg(F.sum("group_size")).first()[0] or 0
    heavy = index.where(F.col("group_size") > max(HEAVY_SHARE, total / HEAVY_SHARE)).select(
        "digest", F.struct("keep_id", "group_size").alias("heavy"))
    # A heavy document needs no second lookup; its id in place of the digest spreads such rows.
    own_key = F.encode(F.concat(F.lit("id "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), "UTF-8")
    rows = (digests.join(F.broadcast(heavy), "digest", "left")
            .withColumn("key", F.when(F.col("heavy").isNull(), F.col("digest")).otherwise(own_key)))
    light = index.select(F.col("digest").alias("key"), F.struct("keep_id", "group_size").alias("light"))
    found = F.coalesce("heavy", "light")
    return (rows.join(light, "key", "left")
            .select("doc_id", found["keep_id"].alias("keep_id"), found["group_size"].alias("group_size"),
                    F.col("doc_id").eqNullSafe(found["keep_id"]).alias("kept"), "digest"))
