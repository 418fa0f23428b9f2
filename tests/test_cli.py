"""The command line runs a plan over a folder of tables and writes its result."""

from __future__ import annotations

import tempfile

from fleetpulse import cli


def test_list_names_every_plan(capsys):
    assert cli.main(["list"]) == 0
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"gold_latest_position", "dashboard_view", "position_poll_ingest", "poll_completeness"} <= names


def test_run_writes_result(spark, tables):
    out = tempfile.mkdtemp(prefix="fleetpulse-cli-test-") + "/gold"
    assert cli.main(["run", "gold_latest_position", "--tables", tables, "--out", out,
                     "--loaded-at", "2026-03-09T06:00:00Z"]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert written.select("data_ingestao").distinct().count() == 1


def test_run_writes_csv_with_terminal(spark, tables):
    from fleetpulse import schemas
    from fleetpulse.sinks import read_csv
    out = tempfile.mkdtemp(prefix="fleetpulse-cli-test-") + "/hits"
    # A terminal name that occurs in the stored hits.
    terminal = spark.read.parquet(f"{tables}/line_search_hits.parquet").filter("tp IS NOT NULL").first().tp
    assert cli.main(["run", "lines_at_terminal", "--tables", tables, "--terminal", terminal,
                     "--out", out, "--csv"]) == 0
    back = read_csv(spark, out, schemas.LINE_SEARCH_HITS)
    assert back.count() > 0 and back.filter(back.tp != terminal).count() == 0
