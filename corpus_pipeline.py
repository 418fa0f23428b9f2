"""Raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet and read again,
so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import decontaminate, line_dedup, near_dup, packing, quality, queries
from fleetpulse.session import new_run_dir, temporary_work
from fleetpulse.sinks import fs


def _without_leftovers(spark: SparkSession, stage: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """The stage's result, stored, so that its work tables can go before the next stage makes its own."""
    path = new_run_dir(spark, "result")
    with temporary_work(spark):
        stage(docs).write.parquet(path)
    return spark.read.parquet(path)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely good than poor or toxic, by the ratings in ``labels``."""
    model = quality.fit(docs, queries.ratings(spark, sf_dir))
    return quality.keep_graded(docs, model, queries.GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest of lines that repeat across documents, up to one edited word."""
    return _without_leftovers(spark, line_dedup.drop_repeated_lines, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without_leftovers(spark, near_dup.drop_near_duplicates, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, each with the texts it holds and where in which documents they stand."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Only the last stage's table is left behind."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        before, path = path, new_run_dir(spark, name.replace(" ", "-"))
        with temporary_work(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            fs.remove_own(spark, before)
    return docs
