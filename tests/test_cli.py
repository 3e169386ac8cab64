import json
import signal
import threading
import time

import pytest

from stagetrace.cli import main
from stagetrace.crosscheck import build_duckdb_sql
from stagetrace.streaming.attribution import quarantine_table
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


@pytest.fixture(scope="module")
def topics(spark, awkward_dir, tmp_path_factory):
    """Publish the plant data as JSON Lines, add one intentionally malformed line and return the CLI source options."""
    topics_dir = tmp_path_factory.mktemp("topics")
    assert (
        main(["publish", "--data", awkward_dir, "--json-lines", str(topics_dir)]) == 0
    )
    (topics_dir / "sensor-a" / "broken.txt").write_text('{"unit":\n')
    return "--json-lines", topics_dir


def test_backfill_and_table_commands(spark, run, topics, awkward_dir, tmp_path):
    home_args = ("--home", tmp_path / "home", "--namespace", "cli")
    assert "cli.product_summary does not exist yet" in run("read", *home_args, status=1)
    assert "broken.txt" in run("backfill", *topics, *home_args, "--strict", status=1)
    for _ in range(2):
        run("backfill", *topics, *home_args)
    run("compact", *home_args)
    run("read", *home_args, "--output", tmp_path / "read")
    summary_df = spark.read.parquet(str(tmp_path / "read"))
    assert_matches_sql(summary_df, build_duckdb_sql("product_summary"), awkward_dir)

    assert "product_summary" in run("tables", *home_args)
    assert "no version 7" in run("read", *home_args, "--version", 7, status=1)
    assert "|insert" in run("changes", *home_args)
    count_command = (
        "sql",
        "SELECT count(*) FROM cli.product_summary",
        "--home",
        tmp_path / "home",
    )
    for command in (
        ("overview", *home_args),
        ("history", *home_args),
        ("inspect", *home_args),
        ("snapshots", *home_args),
        count_command,
    ):
        assert f"|{summary_df.count()} " in run(*command)


def test_run_starts_job_by_name_and_prints_all_rows(
    spark, run, topics, awkward_dir, tmp_path
):
    header, *lines = run(
        "run", "Detail", *topics, "--home", tmp_path, "--drain"
    ).splitlines()
    detail_sql = build_duckdb_sql("product_sensor_detail")
    expected = connect_duckdb(awkward_dir).sql(
        f"SELECT serial_no, sensor_status FROM ({detail_sql})"
    )
    assert (
        header == f"detail, batch 1: {len(lines)} new or revised rows"
        and len(lines) > 100
    )
    assert_same_rows(
        [(row["serial_no"], row["sensor_status"]) for row in map(json.loads, lines)],
        expected.fetchall(),
    )
    (quarantined_row,) = (
        quarantine_table(spark, str(tmp_path / "runs/000001-detail")).read().collect()
    )
    assert quarantined_row.source_file.endswith("broken.txt")
    assert (
        run("run", "detail", *topics, "--home", tmp_path, "--drain", "--resume") == ""
    )


def test_sigterm_stops_job_gracefully(spark, run, tmp_path):
    def send_sigterm_when_ready() -> None:
        while signal.getsignal(signal.SIGTERM) == signal.SIG_DFL:
            time.sleep(0.1)
        signal.raise_signal(signal.SIGTERM)

    (tmp_path / "log").mkdir()
    threading.Thread(target=send_sigterm_when_ready, daemon=True).start()
    assert "Stopping" in run(
        "run", "summary", "--log", tmp_path / "log", "--home", tmp_path / "home"
    )
    assert not spark.streams.active


def test_monitor_output_matches_reference_sql(
    spark, run, topics, awkward_dir, tmp_path
):
    run(
        "monitor",
        "warnings",
        *topics,
        "--home",
        tmp_path,
        "--drain",
        "--output",
        tmp_path / "out",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        build_duckdb_sql("stop_warnings"),
        awkward_dir,
    )


def test_head_watch_report_and_sql_commands(run, topics, awkward_dir):
    assert run("head", "sensor-b", *topics, "--count", 2).count("sensor_code") == 2
    assert (
        run("watch", "sensor-b", *topics, "--from-beginning", "--count", 3).count(
            "sensor_code"
        )
        == 3
    )
    assert "|m1 " in run("report", "products_by_equipment", "--data", awkward_dir)
    for _ in range(2):
        assert "|probe " in run(
            "sql", "SELECT DISTINCT sensor_id FROM sensor_a", "--data", awkward_dir
        )
