"""Fleet activity: readings by day, weekday and period, hour and line; accessibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import direction_name, full_sign, parse_update_time, utc_date, utc_hour
from fleetpulse.operators.joins import broadcast_if_small


def daily_active_lines(readings: DataFrame) -> DataFrame:
    """Per UTC reading date: distinct line signs and readings (malformed times are left out)."""
    t = parse_update_time("hr_atualizacao")
    return readings.select(utc_date(t).alias("dia_leitura"), "codigo_linha") \
        .filter(F.col("dia_leitura").isNotNull()) \
        .groupBy("dia_leitura").agg(F.count_distinct("codigo_linha").alias("active_lines"),
                                    F.count(F.lit(1)).alias("readings"))


def readings_by_weekday_period(silver: DataFrame) -> DataFrame:
    """Silver readings per weekday and period of the day."""
    return silver.groupBy("dia_semana", "periodo_do_dia").agg(F.count(F.lit(1)).alias("readings"))


def accessible_share_by_line(silver: DataFrame) -> DataFrame:
    """Per line sign: readings, readings from accessible vehicles and their share."""
    return silver.filter(F.col("codigo_linha").isNotNull()).groupBy("codigo_linha").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.when(F.col("acessivel") == "Sim", 1).otherwise(0)).cast("bigint").alias("accessible"),
    ).withColumn("share", F.col("accessible") / F.col("readings"))


def hourly_line_activity(silver: DataFrame) -> DataFrame:
    """Silver readings per line sign and UTC hour (readings without a time are left out)."""
    return silver.filter(F.col("hora").isNotNull()).groupBy("codigo_linha", "hora") \
        .agg(F.count(F.lit(1)).alias("readings"))


def approx_distinct_signs_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ingestion date, a HyperLogLog++ estimate of distinct non-NULL line signs.

    The sketch is a fixed-size buffer merged across tasks, so the cost does
    not grow with the number of signs; ``rsd`` is its relative standard error.
    """
    return readings.groupBy("ano", "mes", "dia").agg(
        F.approx_count_distinct("codigo_linha", rsd).cast("bigint").alias("signs"))


def _zone_signs(hits: DataFrame) -> DataFrame:
    """Distinct full signs of the lines that each zone's search found."""
    return hits.filter(F.col("zona").isNotNull()) \
        .select(full_sign("lt", "tl").alias("codigo_linha"), "zona").distinct()


def zone_daily_activity(readings: DataFrame, hits: DataFrame) -> DataFrame:
    """Per zone and UTC reading date: readings and distinct signs of lines the zone's search found.

    A reading belongs to every zone under which a hit with its full sign is
    stored. Every zone has a row for every date from the first reading to
    the last, with zeros where it is silent. Readings are first counted per
    (sign, date), so the join to the small (sign, zone) dimension sees one
    row per sign and day.
    """
    t = parse_update_time("hr_atualizacao")
    per_day = readings.groupBy("codigo_linha", utc_date(t).alias("dia_leitura")).agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("dia_leitura").isNotNull())
    span = per_day.agg(F.min("dia_leitura").alias("first"), F.max("dia_leitura").alias("last"))
    days = span.filter(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("dia_leitura"))
    zones = _zone_signs(hits)
    active = per_day.join(broadcast_if_small(zones), "codigo_linha").groupBy("zona", "dia_leitura").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("active_signs"))
    return zones.select("zona").distinct().crossJoin(days).join(active, ["zona", "dia_leitura"], "left") \
        .select("zona", "dia_leitura", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("readings", "active_signs")])


def line_direction_balance(catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """Per full sign of the catalogue: readings by direction code, and the directions the catalogue has.

    A direction that the catalogue has and no reading shows is one that
    never reports. Missing and unknown codes are counted apart. Readings are
    counted per sign before the join.
    """
    some = lambda condition: F.count(F.when(condition, 1))
    code = F.col("sentido")
    counts = readings.filter(F.col("codigo_linha").isNotNull()).groupBy("codigo_linha").agg(
        some(code == 1).alias("ida_readings"), some(code == 2).alias("volta_readings"),
        some(code.isNull() | ~code.isin(1, 2)).alias("other_readings"))
    has = lambda direction: F.coalesce(F.bool_or(F.col("sl") == direction), F.lit(False))
    signs = catalog.groupBy(full_sign("lt", "tl").alias("LetreiroCompleto")).agg(
        has(1).alias("ida_in_catalog"), has(2).alias("volta_in_catalog"))
    joined = signs.join(counts, F.col("LetreiroCompleto") == F.col("codigo_linha"), "left")
    return joined.select("LetreiroCompleto", "ida_in_catalog", "volta_in_catalog",
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ida_readings", "volta_readings", "other_readings")])


def reading_gaps_per_line(catalog: DataFrame, readings: DataFrame, poll_seconds: int = 600) -> DataFrame:
    """Per line sign, decoded direction and ingestion date: polls with a reading and the longest
    run of consecutive polls without one, counting from the day's first to its last poll
    (gaps in whole poll intervals, rounded down).

    Every sign and direction of the catalogue or the readings has a row for
    every date, so a line that is silent all day shows a gap of the whole
    day. Readings are first reduced to distinct (sign, direction, poll), so
    each window partition holds at most one row per poll of the day.
    """
    date = ["ano", "mes", "dia"]
    line = ["codigo_linha", "sentido"]
    seen = readings.filter(F.col("codigo_linha").isNotNull()).select(
        "codigo_linha", direction_name("sentido").alias("sentido"), *date,
        F.unix_seconds("ingested_at").alias("poll")).distinct()
    bounds = readings.groupBy(*date).agg(F.min(F.unix_seconds("ingested_at")).alias("first_poll"),
                                        F.max(F.unix_seconds("ingested_at")).alias("last_poll"))
    w = Window.partitionBy(*line, *date).orderBy("poll")
    steps = seen.join(bounds, date).withColumn(
        "prev", F.coalesce(F.lag("poll").over(w), F.col("first_poll") - poll_seconds))
    per_group = steps.groupBy(*line, *date).agg(
        F.count(F.lit(1)).alias("polls_seen"),
        F.max(F.floor((F.col("poll") - F.col("prev")) / poll_seconds) - 1).alias("inner_gap"),
        F.max("poll").alias("last_seen"))
    lines = catalog.select(full_sign("lt", "tl").alias("codigo_linha"), direction_name("sl").alias("sentido")) \
        .unionByName(seen.select(*line)).distinct()
    tail = F.floor((F.col("last_poll") - F.coalesce("last_seen", F.col("first_poll") - poll_seconds)) / poll_seconds)
    return lines.crossJoin(bounds).join(per_group, [*line, *date], "left").select(
        *line, *date, F.coalesce("polls_seen", F.lit(0)).alias("polls_seen"),
        F.greatest("inner_gap", tail).cast("bigint").alias("longest_gap_polls"))


def zone_coverage_by_hour(readings: DataFrame, hits: DataFrame) -> DataFrame:
    """Per search zone and UTC hour of the reading: the zone's line signs, how many reported in
    that hour at least once, and the share. Every zone has all 24 hours.

    Readings are reduced to distinct (sign, hour) before the join to the
    small (sign, zone) dimension.
    """
    t = parse_update_time("hr_atualizacao")
    sign_hours = readings.select("codigo_linha", utc_hour(t).alias("hora")) \
        .filter(F.col("codigo_linha").isNotNull() & F.col("hora").isNotNull()).distinct()
    zones = _zone_signs(hits)
    hours = zones.groupBy("zona").agg(F.count(F.lit(1)).alias("zone_lines")) \
        .withColumn("hora", F.explode(F.sequence(F.lit(0), F.lit(23))))
    reporting = sign_hours.join(broadcast_if_small(zones), "codigo_linha") \
        .groupBy("zona", "hora").agg(F.count(F.lit(1)).alias("reporting_lines"))
    found = F.coalesce("reporting_lines", F.lit(0))
    return hours.join(reporting, ["zona", "hora"], "left").select(
        "zona", "hora", "zone_lines", found.alias("reporting_lines"), (found / F.col("zone_lines")).alias("share"))
