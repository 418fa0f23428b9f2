"""The line catalogue over time, and the terminals it names."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetpulse.functions import direction_name, full_sign, load_stamp, parse_update_time
from fleetpulse.operators.joins import broadcast_if_small

_STATE = ["lc", "lt", "sl", "tl", "tp", "ts"]


def line_history(hits: DataFrame, catalog: DataFrame, loaded_at: dt.datetime | str | None = None) -> DataFrame:
    """One row per version of each line, from when it was first seen to when the next one was.

    ``hits`` holds lines as known at ``fetched_at``, ``catalog`` as known at ``loaded_at``. Hits
    without an id, or not older than the load, are ignored. Where one search returned a line in
    several states, the first by sign, type, direction, terminals and circular flag counts. A
    search that didn't return a line ends no version. The last version stays open (``valid_to``
    NULL) if the catalogue has the line, and else ends at the load.
    """
    load = load_stamp(loaded_at)
    known = hits.filter(F.col("cl").isNotNull() & (F.col("fetched_at") < load)) \
        .select("cl", F.col("fetched_at").alias("valid_from"), *_STATE, F.lit(False).alias("listed")).distinct() \
        .unionByName(catalog.filter(F.col("cl").isNotNull())
                     .select("cl", load.alias("valid_from"), *_STATE, F.lit(True).alias("listed")))
    line = Window.partitionBy("cl")
    in_time = line.orderBy("valid_from")
    first = line.orderBy("valid_from", *[F.col(c).asc_nulls_last() for c in ("lt", "tl", "sl", "tp", "ts", "lc")])
    state = F.struct(*_STATE)
    return known \
        .withColumns({"listed": F.max("listed").over(line), "before": F.lag("valid_from").over(first)}) \
        .filter(~F.col("before").eqNullSafe(F.col("valid_from"))) \
        .withColumn("before", F.lag(state).over(in_time)) \
        .filter(~F.col("before").eqNullSafe(state)) \
        .withColumn("next", F.lead("valid_from").over(in_time)) \
        .select("cl", "valid_from", F.coalesce("next", F.when(~F.col("listed"), load)).alias("valid_to"), *_STATE)


def _periods_of_signs(history: DataFrame) -> DataFrame:
    """Which version counts for a full sign and direction, as periods that don't overlap.

    Lines that share sign and direction may have versions at the same time; the latest to begin
    counts, then that of the smallest id. When it ends, an earlier one that still holds comes back.
    """
    version = F.struct("valid_from", (-F.col("cl")).alias("order"), "valid_to", "cl", "lc", "tl", "tp", "ts")
    signs = history.groupBy(full_sign("lt", "tl").alias("sign"), direction_name("sl").alias("direction")) \
        .agg(F.collect_list(version).alias("versions"))
    ends = F.filter(F.transform("versions", lambda v: v["valid_to"]), lambda t: t.isNotNull())
    times = F.array_distinct(F.concat(F.transform("versions", lambda v: v["valid_from"]), ends))

    def period(start: Column) -> Column:
        holds = lambda v: (v["valid_from"] <= start) & (v["valid_to"].isNull() | (start < v["valid_to"]))
        return F.struct(start.alias("period_from"), F.array_min(F.filter("times", lambda t: t > start)).alias("period_to"),
                        F.array_max(F.filter("versions", holds)).alias("version"))

    return signs.withColumn("times", times) \
        .select("sign", "direction", F.inline(F.transform("times", period))).filter(F.col("version").isNotNull())


def reading_line_version(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Every reading with the line as it was at the reading's time, NULL where no version fits.

    An as-of join. The versions are first turned into periods of which one at most holds at any
    time, so the join neither repeats nor drops a reading. The periods are broadcast after a size
    check and the readings stay where they are; beyond it, a shuffle join splits busy signs.
    """
    periods = broadcast_if_small(_periods_of_signs(history).select(
        "sign", "direction", "period_from", "period_to", "version.cl", "version.valid_from",
        *[F.col(f"version.{c}") for c in ("lc", "tl", "tp", "ts")]))
    timed = readings.select("codigo_linha", "sentido", "latitude", "longitude",
                            parse_update_time("hr_atualizacao").alias("hr_atualizacao"))
    fits = (F.col("codigo_linha") == F.col("sign")) & (direction_name("sentido") == F.col("direction")) \
        & (F.col("hr_atualizacao") >= F.col("period_from")) \
        & (F.col("period_to").isNull() | (F.col("hr_atualizacao") < F.col("period_to")))
    return timed.join(periods, fits, "left").drop("sign", "direction", "period_from", "period_to")


@F.pandas_udf(StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    """Unicode canonical decomposition, which Spark has no function for."""
    return text.str.normalize("NFD")


def terminal_key(name: Column | str) -> Column:
    """A terminal's name without accents, case and stray white space; NULL if nothing is left."""
    bare = F.upper(F.regexp_replace(_decomposed(name), r"\p{Mn}+", ""))
    return F.nullif(F.btrim(F.regexp_replace(bare, r"(?U)\s+", " ")), F.lit(""))


def terminal_directory(catalog: DataFrame) -> DataFrame:
    """One row per terminal under its most frequent spelling, with the catalogue lines that serve it."""
    return keyed_terminals(catalog).drop("key")


def keyed_terminals(catalog: DataFrame) -> DataFrame:
    """The terminal directory with each terminal's ``terminal_key``.

    Spellings that differ in case, accents, Unicode form or stray white space are one terminal;
    ties go to the smallest spelling. ``lines`` counts a line once, even with the terminal at
    both ends. Names are normalised once per distinct pair of terminals.
    """
    pairs = catalog.groupBy("tp", "ts").agg(F.count(F.lit(1)).alias("n")) \
        .withColumns({"main": terminal_key("tp"), "secondary": terminal_key("ts")})
    none = F.lit(0).cast("bigint")
    again = F.when(F.col("main") == F.col("secondary"), none).otherwise(F.col("n"))
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("main").alias("key"), F.col("tp").alias("spelling"),
                 F.col("n").alias("lines_main"), none.alias("lines_secondary"), F.col("n").alias("lines")),
        F.struct(F.col("secondary").alias("key"), F.col("ts").alias("spelling"),
                 none.alias("lines_main"), F.col("n").alias("lines_secondary"), again.alias("lines")),
    ))).filter(F.col("key").isNotNull())
    counts = ("lines_main", "lines_secondary", "lines")
    spellings = ends.groupBy("key", "spelling").agg(*[F.sum(c).alias(c) for c in counts])
    uses = F.col("lines_main") + F.col("lines_secondary")
    return spellings.groupBy("key").agg(
        F.min(F.struct(-uses, "spelling"))["spelling"].alias("terminal"),
        F.count(F.lit(1)).alias("spellings"),
        *[F.sum(c).alias(c) for c in counts])
