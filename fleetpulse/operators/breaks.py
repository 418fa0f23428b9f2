"""Hours at which a line's share of all readings changes level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

# Each break costs this many times the logarithm of the number of hours.
BREAK_COST = 3
# Costs that differ by less than rounding errors are equal.
EQUAL = 1e-9

BREAKS = ArrayType(StructType().add("hour", IntegerType()).add("share_before", DoubleType()).add("share_after", DoubleType()))


def best_cuts(counts: np.ndarray, totals: np.ndarray) -> list[int]:
    """Where to cut the series so that periods of even shares and few breaks cost the least.

    A period costs ``-n ln(n / N)`` for its counts n and N. From the last hour back, each hour
    learns the cheapest way to the end. An end of the first period that already loses to a break
    right here never wins for an earlier hour, since splitting a period never costs more, so few
    ends stay in play.
    """
    hours, cost_of_break = len(counts), BREAK_COST * math.log(len(counts))
    n, all_n = (np.concatenate([[0], np.cumsum(values)]) for values in (counts, totals))
    cost, breaks, end = np.zeros(hours + 1), np.zeros(hours + 1, np.int64), np.zeros(hours, np.int64)
    ends = np.array([hours])
    for start in range(hours - 1, -1, -1):
        own, total = n[ends] - n[start], all_n[ends] - all_n[start]
        period = -own * np.log(np.where(own > 0, own, total) / total)
        more = ends < hours
        costs = period + cost[ends] + cost_of_break * more
        least = costs.min()
        equal = np.flatnonzero(costs <= least + EQUAL * (1 + abs(least)))
        best = equal[np.lexsort((ends[equal], breaks[ends[equal]] + more[equal]))[0]]
        cost[start], breaks[start], end[start] = costs[best], breaks[ends[best]] + more[best], ends[best]
        ends = np.append(ends[costs <= least + cost_of_break + EQUAL * (1 + abs(least))], start)
    cuts, at = [], 0
    while end[at] < hours:
        at = int(end[at])
        cuts.append(at)
    return cuts


@F.pandas_udf(BREAKS)
def _breaks(hours: pd.Series, counts: pd.Series, totals: pd.Series) -> pd.Series:
    def of_line(at: np.ndarray, n: np.ndarray, total: np.ndarray) -> list[dict]:
        series = np.zeros(len(total), np.int64)
        series[at] = n
        cuts = [0, *best_cuts(series, total), len(total)]
        shares = [series[a:b].sum() / total[a:b].sum() for a, b in zip(cuts, cuts[1:])]
        return [{"hour": cut, "share_before": before, "share_after": after} for cut, before, after in zip(cuts[1:], shares, shares[1:])]

    return pd.Series([of_line(*line) for line in zip(hours, counts, totals)], dtype=object)


def line_service_breaks(readings: DataFrame) -> DataFrame:
    """One row per break in a line's service, with its share of all readings before and after.

    Shares leave out what hits all lines, such as nights. Readings are counted per line and hour
    first, so a line has one row an hour, however busy it is; the hours of the whole table go to
    every task as one short list.
    """
    hourly = readings.groupBy(
        "codigo_linha", F.timestamp_seconds(F.floor(F.unix_seconds("ingested_at") / 3600) * 3600).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"))
    totals = hourly.filter(F.col("hour").isNotNull()).groupBy("hour").agg(F.sum("n").alias("n"))
    series = totals.agg(F.sort_array(F.collect_list(F.struct("hour", "n"))).alias("series")) \
        .select(F.transform("series", lambda h: h["hour"]).alias("hours"), F.transform("series", lambda h: h["n"]).alias("totals"))
    lines = hourly.filter(F.col("codigo_linha").isNotNull() & F.col("hour").isNotNull()).crossJoin(F.broadcast(series.select("hours"))) \
        .select("codigo_linha", F.struct((F.array_position("hours", F.col("hour")) - 1).alias("at"), "n").alias("count")) \
        .groupBy("codigo_linha").agg(F.collect_list("count").alias("counts"))
    found = lines.crossJoin(F.broadcast(series)).select("codigo_linha", "hours", F.explode(_breaks(
        F.transform("counts", lambda c: c["at"]), F.transform("counts", lambda c: c["n"]), F.col("totals"))).alias("found"))
    return found.select("codigo_linha", F.get("hours", F.col("found.hour")).alias("break_at"), "found.share_before", "found.share_after")
