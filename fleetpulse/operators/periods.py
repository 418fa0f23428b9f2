"""Daily summaries that can be merged, and reports on any range of days from them alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import parse_update_time, utc_date
from fleetpulse.sinks import overwrite_partitions

# Sizes of the sketches: about 1 % error in distinct signs, and well below 1 % of rank in lags.
SIGNS_LOG2 = 14
LAGS_K = 1600


def summarize_days(readings: DataFrame) -> DataFrame:
    """``day, readings, signs, lags`` per UTC day of the poll: a count and two sketches, some tens of kB in all."""
    lag = F.unix_seconds("ingested_at") - F.unix_seconds(parse_update_time("hr_atualizacao"))
    return readings.select(utc_date("ingested_at").alias("day"), "codigo_linha", lag.alias("lag")).groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("codigo_linha", SIGNS_LOG2).alias("signs"),
        F.kll_sketch_agg_bigint("lag", LAGS_K).alias("lags"))


def store_day_summaries(readings: DataFrame, path: str) -> None:
    """Store the summaries of the days in ``readings``, whole days each, and leave all other days as they are."""
    overwrite_partitions(summarize_days(readings), path, ("day",))


def read_day_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("readings bigint, signs binary, lags binary, day date").parquet(path)


def period_activity(summaries: DataFrame) -> DataFrame:
    """Readings, distinct signs and lag quantiles of every period between two days, from their summaries.

    The periods that begin on one day are merged one from the other, a day at a time.
    """
    first = summaries.select(F.col("day").alias("first_day"))
    period = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = first.join(summaries, F.col("first_day") <= F.col("day")).select(
        "first_day", F.col("day").alias("last_day"), F.sum("readings").over(period).alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("signs").over(period)).alias("signs"),
        F.kll_merge_agg_bigint("lags").over(period).alias("lags"))
    lag = lambda q: F.when(F.kll_sketch_get_n_bigint("lags") > 0, F.kll_sketch_get_quantile_bigint("lags", F.lit(q))).cast("double")
    return merged.select("first_day", "last_day", "readings", "signs", lag(0.5).alias("p50_lag_seconds"), lag(0.95).alias("p95_lag_seconds"))
