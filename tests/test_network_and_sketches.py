"""Terminal components against a brute-force union-find, and the approximate aggregates
against exact answers."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetpulse import schemas
from fleetpulse.functions import parse_update_time
from fleetpulse.operators import activity, graph, quality
from fleetpulse.sources import read_table


def union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    names = [f"T{i:03d}" for i in range(60)] + ["Ç", "é"]
    rows = []
    for i in range(70):
        tp = rnd.choice(names + [None])
        ts = rnd.choice(names + [None])
        rows.append((i, False, str(i), 1, 10, tp, ts))
    # A long chain, so labels must travel far.
    rows += [(1000 + i, False, "c", 1, 10, f"C{i:03d}", f"C{i + 1:03d}") for i in range(40)]
    catalog = spark.createDataFrame(rows, schemas.LINE_CATALOG)
    nodes = {x for r in rows for x in (r[5], r[6]) if x is not None}
    edges = [(r[5], r[6]) for r in rows if r[5] is not None and r[6] is not None]
    expected = union_find_components(edges, nodes)
    got = {r.terminal: (r.componente, r.tamanho) for r in graph.terminal_components(catalog).collect()}
    assert got == expected


@pytest.mark.parametrize("order", ["ascending", "descending", "shuffled", "smallest name at the far end"])
def test_long_chain_is_one_component(spark, order):
    names = list(range(301))
    if order == "descending":
        names.reverse()
    elif order == "shuffled":
        random.Random(5).shuffle(names)
    elif order == "smallest name at the far end":
        names = [0, *range(300, 0, -1)]
    nodes = spark.createDataFrame([(n,) for n in names], "node long")
    links = spark.createDataFrame(list(zip(names, names[1:])), "a long, b long")
    got = graph.connected_components(nodes, links).collect()
    assert sorted(r.node for r in got) == list(range(301))
    assert {r.label for r in got} == {0}


def test_approx_distinct_signs_within_five_percent(spark, tables):
    readings = read_table(spark, tables, "position_readings")
    exact = {(r.ano, r.mes, r.dia): r.n for r in readings.groupBy("ano", "mes", "dia")
             .agg(F.count_distinct("codigo_linha").alias("n")).collect()}
    approx = {(r.ano, r.mes, r.dia): r.signs for r in activity.approx_distinct_signs_per_day(readings).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def _exact_quantile(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_lag_quantiles_within_one_percent_of_rank(spark, tables):
    readings = read_table(spark, tables, "position_readings")
    t = parse_update_time("hr_atualizacao")
    lags = readings.select("ano", "mes", "dia", (F.unix_seconds("ingested_at") - F.unix_seconds(t)).alias("lag")) \
        .filter("lag IS NOT NULL").groupBy("ano", "mes", "dia").agg(F.collect_list("lag").alias("lags"))
    exact = {(r.ano, r.mes, r.dia): r.lags for r in lags.collect()}
    got = {(r.ano, r.mes, r.dia): r for r in quality.reading_lag_quantiles(readings).collect()}
    assert got.keys() == exact.keys()
    for k, values in exact.items():
        for q, col in ((0.5, "p50_lag_seconds"), (0.95, "p95_lag_seconds")):
            lo = _exact_quantile(values, max(q - 0.01, 0))
            hi = _exact_quantile(values, min(q + 0.01, 1))
            assert lo <= got[k][col] <= hi
