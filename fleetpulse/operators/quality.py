"""Data-quality profiles of bronze positions and the line catalogue.

These reports make the dirt of the raw feeds visible day by day: bad
signs, directions, coordinates and times, repeated rows, late readings,
gaps between polls, signs without a line and lines without readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import direction_name, full_sign, parse_update_time
from fleetpulse.operators.silver import silver_lines

DATE = ["ano", "mes", "dia"]
LATE_SECONDS = 3600
POLL_INTERVAL = "10 minutes"
READING_FIELDS = ["codigo_linha", "sentido", "latitude", "longitude", "hr_atualizacao", "acessivel"]
LINE_FIELDS = ["lc", "lt", "sl", "tl", "tp", "ts"]


def _lag_seconds(readings: DataFrame) -> DataFrame:
    t = parse_update_time("hr_atualizacao")
    lag = F.unix_seconds(F.col("ingested_at")) - F.unix_seconds(t)
    return readings.select(*DATE, lag.alias("lag")).filter(F.col("lag").isNotNull())


def bronze_quality_profile(readings: DataFrame) -> DataFrame:
    """Per ingestion date, counts of each kind of dirt; every count counts rows, repeats included.

    Rows are first collapsed to distinct rows with their multiplicity, so
    the repeated-row count needs no second pass and the per-row checks run
    once per distinct row.
    """
    cols = readings.columns
    distinct_rows = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    sign, dirn = F.col("codigo_linha"), F.col("sentido")
    lat, lon = F.col("latitude"), F.col("longitude")
    checks = {
        "null_sign": sign.isNull(),
        "bare_sign": sign.isNotNull() & ~sign.contains("-"),
        "bad_direction": dirn.isNull() | ~dirn.isin(1, 2),
        "missing_position": lat.isNull() | lon.isNull(),
        "zero_position": (lat == 0) & (lon == 0),
        "bad_time": parse_update_time("hr_atualizacao").isNull(),
        "null_flag": F.col("acessivel").isNull(),
    }
    aggs = [F.sum("n").cast("bigint").alias("rows")]
    aggs += [F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint").alias(name)
             for name, cond in checks.items()]
    aggs += [(F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows")]
    return distinct_rows.groupBy(*DATE).agg(*aggs)


def reading_lag_profile(readings: DataFrame) -> DataFrame:
    """Per ingestion date: valid times, readings over an hour late, readings from the future, largest lag."""
    lag = F.col("lag")
    return _lag_seconds(readings).groupBy(*DATE).agg(
        F.count(F.lit(1)).alias("valid_times"),
        F.sum(F.when(lag > LATE_SECONDS, 1).otherwise(0)).cast("bigint").alias("late_readings"),
        F.sum(F.when(lag < 0, 1).otherwise(0)).cast("bigint").alias("future_readings"),
        F.max(lag).cast("bigint").alias("max_lag_seconds"),
    )


def late_reading_share_by_line(readings: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per line sign and ingestion date: readings with a valid time, those more than
    ``late_seconds`` older than their poll, and the late share."""
    t = parse_update_time("hr_atualizacao")
    lag = F.unix_seconds(F.col("ingested_at")) - F.unix_seconds(t)
    timed = readings.filter(F.col("codigo_linha").isNotNull() & t.isNotNull()) \
        .select("codigo_linha", *DATE, lag.alias("lag"))
    return timed.groupBy("codigo_linha", *DATE).agg(
        F.count(F.lit(1)).alias("valid_times"),
        F.sum(F.when(F.col("lag") > late_seconds, 1).otherwise(0)).cast("bigint").alias("late_readings"),
    ).withColumn("late_share", F.col("late_readings") / F.col("valid_times"))


def reading_lag_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ingestion date, approximate median and 95th percentile of the reading lag in seconds.

    ``percentile_approx`` keeps a bounded quantile sketch per group; its
    rank error is at most 1/``accuracy`` of the group's rows.
    """
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    return _lag_seconds(readings).groupBy(*DATE).agg(q.alias("q")).select(
        *DATE, F.col("q")[0].cast("double").alias("p50_lag_seconds"),
        F.col("q")[1].cast("double").alias("p95_lag_seconds"))


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct vehicle reading, with how often and when it was seen."""
    return readings.groupBy(*READING_FIELDS).agg(
        F.count(F.lit(1)).alias("times_seen"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def unmatched_position_signs(readings: DataFrame, hits: DataFrame) -> DataFrame:
    """Reading signs equal to no full sign of any stored line, with their reading counts.

    Readings are counted per sign before the anti join, so the join sees
    one row per sign; adaptive execution broadcasts the smaller side.
    """
    signs = readings.filter(F.col("codigo_linha").isNotNull()).groupBy("codigo_linha") \
        .agg(F.count(F.lit(1)).alias("readings"))
    known = silver_lines(hits).select("LetreiroCompleto").distinct()
    return signs.join(known, F.col("codigo_linha") == F.col("LetreiroCompleto"), "left_anti")


def poll_completeness(readings: DataFrame, interval: str = POLL_INTERVAL) -> DataFrame:
    """One row per poll mark from the first to the last poll: readings and distinct signs, 0 in gaps."""
    per_poll = readings.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("codigo_linha").alias("lines"))
    marks = readings.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")) \
        .select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {interval}"))).alias("ingested_at"))
    return marks.join(per_poll, "ingested_at", "left").select(
        "ingested_at", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def silent_lines(catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """Catalogue line directions that no decoded reading matches by full sign and direction."""
    lines = catalog.select("cl", full_sign("lt", "tl").alias("LetreiroCompleto"),
                           direction_name("sl").alias("Sentido"))
    seen = readings.filter(F.col("codigo_linha").isNotNull()) \
        .select(F.col("codigo_linha").alias("seen_sign"),
                direction_name("sentido").alias("seen_direction")).distinct()
    cond = (F.col("LetreiroCompleto") == F.col("seen_sign")) & (F.col("Sentido") == F.col("seen_direction"))
    return lines.join(seen, cond, "left_anti")


def line_catalog_changes(catalog: DataFrame, hits: DataFrame) -> DataFrame:
    """Lines ``added`` to, ``removed`` from or ``changed`` in the catalogue since the stored search.

    Hits are reduced to their distinct versions per line id before a full
    outer join on the id; NULL equals NULL when comparing fields.
    """
    cat = catalog.filter(F.col("cl").isNotNull()).select("cl", *[F.col(c).alias(f"c_{c}") for c in LINE_FIELDS])
    versions = hits.filter(F.col("cl").isNotNull()).select("cl", *LINE_FIELDS).distinct() \
        .select("cl", *[F.col(c).alias(f"h_{c}") for c in LINE_FIELDS], F.lit(True).alias("in_hits"))
    joined = cat.withColumn("in_catalog", F.lit(True)).join(versions, "cl", "full")
    same = None
    for c in LINE_FIELDS:
        eq = F.col(f"c_{c}").eqNullSafe(F.col(f"h_{c}"))
        same = eq if same is None else same & eq
    per_line = joined.groupBy("cl").agg(
        F.max(F.coalesce("in_catalog", F.lit(False))).alias("in_catalog"),
        F.max(F.coalesce("in_hits", F.lit(False))).alias("in_hits"),
        F.max(F.coalesce("in_catalog", F.lit(False)) & F.coalesce("in_hits", F.lit(False)) & ~same)
        .alias("differs"))
    change = F.when(~F.col("in_hits"), F.lit("added")) \
        .when(~F.col("in_catalog"), F.lit("removed")) \
        .when(F.col("differs"), F.lit("changed"))
    return per_line.select("cl", change.alias("change")).filter(F.col("change").isNotNull())


def zone_overlap_lines(hits: DataFrame) -> DataFrame:
    """Line ids returned under two or more zones, with the zones, distinct and sorted.

    Hits are reduced to distinct (line, zone) pairs first, so each list
    holds at most one entry per zone.
    """
    pairs = hits.filter(F.col("cl").isNotNull() & F.col("zona").isNotNull()).select("cl", "zona").distinct()
    return pairs.groupBy("cl").agg(
        F.count(F.lit(1)).alias("zonas"),
        F.sort_array(F.collect_list("zona")).alias("zone_list"),
    ).filter(F.col("zonas") >= 2)


def gold_store_audit(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Problems in a stored gold table, one row per (key, issue).

    Issues: ``no_time`` (no reading time), ``after_load`` (reading time
    later than the row's load time) and ``retired_sign`` (the sign is no
    full sign of today's catalogue).
    """
    signs = catalog.select(full_sign("lt", "tl").alias("sign")).distinct()
    flagged = store.join(signs, F.col("codigo_linha") == F.col("sign"), "left")
    issues = F.array_compact(F.array(
        F.when(F.col("hr_atualizacao").isNull(), F.lit("no_time")),
        F.when(F.col("hr_atualizacao") > F.col("data_ingestao"), F.lit("after_load")),
        F.when(F.col("sign").isNull(), F.lit("retired_sign"))))
    return flagged.select("DescricaoCompleto", "Sentido", "codigo_linha", F.explode(issues).alias("issue"))
