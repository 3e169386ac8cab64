"""Incremental results must match the batch result regardless of load order or crashes."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stagetrace.crosscheck import build_duckdb_sql
from stagetrace.model import PRODUCT_KEY
from stagetrace.plans.incremental import (
    DETAIL_TABLE,
    SUMMARY_TABLE,
    DetailTracker,
    SummaryTracker,
)
from stagetrace.sources.messages import Load
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.files import Files
from stagetrace.storage.versioned import VersionedTable
from tests.awkward_plant import write_tables
from tests.compare import assert_matches_sql, assert_same_rows


class SimulatedCrash(Exception):
    pass


def crash_before_commit(monkeypatch, folder_name: str) -> None:
    original_create_json = Files.create_json

    def create_or_crash(files, file, content):
        if f"/{folder_name}/commits/" in file:
            raise SimulatedCrash
        original_create_json(files, file, content)

    monkeypatch.setattr(Files, "create_json", create_or_crash)


@pytest.mark.parametrize(
    ("tracker_type", "spec", "statement"),
    [
        (SummaryTracker, SUMMARY_TABLE, "product_summary"),
        (DetailTracker, DETAIL_TABLE, "product_sensor_detail"),
    ],
)
def test_out_of_order_loads_with_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, tracker_type, spec, statement
):
    (full_load,) = PlantTables(spark, awkward_dir).loads()

    def merge_load(load_number: int) -> VersionedTable:
        table = VersionedTable(spark, str(tmp_path / "table"), spec)
        load = full_load.where(f"pmod(hash(msg_id), 3) + 1 = {load_number}")
        tracker_type(spark, str(tmp_path / "state")).merge_into(
            table, load_number, load
        )
        return table

    for load_number, crash_point in enumerate(
        ["readings", "table", "intervals"], start=1
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_before_commit(patch, crash_point)
            merge_load(load_number)
        merge_load(load_number)
    table = merge_load(2)
    assert table.versions() == [1, 2, 3]
    assert_matches_sql(table.read(), build_duckdb_sql(statement), awkward_dir)


@pytest.fixture
def loads(spark, tmp_path) -> tuple[Load, Load]:
    """Return two loads: four products on consecutive days, then late and resent messages for three of them."""

    def build_load(name: str, events: list[tuple], readings: list[tuple]) -> Load:
        tables = {
            "process_events_raw": [
                (0, serial, "process_1", *fields, "m1", None, None)
                for serial, *fields in events
            ],
            "sensor_a_raw": [
                (0, "A", time, temp, None, "m1", "RUNNING", None)
                for time, temp in readings
            ],
        }
        return PlantTables(spark, write_tables(tmp_path / name, tables)).loads()[0]

    days = {
        "untouched": "2025-01-01",
        "late reading": "2025-01-02",
        "late end": "2025-01-03",
        "resent": "2025-01-04",
    }
    bounds = {"start": "10:00:00", "end": "10:00:05"}
    initial_load = build_load(
        "first",
        [
            (serial, event_type, f"{day}T{time}")
            for serial, day in days.items()
            for event_type, time in bounds.items()
        ],
        [
            (f"{day}T10:00:0{second}", temp)
            for day in days.values()
            for second, temp in ((5, 30.0), (7, 40.0))
        ],
    )
    late_load = build_load(
        "second",
        [
            ("late end", "end", "2025-01-03T10:00:08"),
            ("resent", "end", "2025-01-04T10:00:05"),
        ],
        [("2025-01-02T10:00:01", 32.0), ("2025-01-04T10:00:06", 99.0)],
    )
    return initial_load, late_load


def corrupt_unneeded_state_files(state_dir: Path) -> None:
    """Corrupt the state files that the second load should skip, so reading any of them fails the test."""
    reading_files = list(state_dir.glob("readings/data/*/*2025-01-0[124]*/*.parquet"))
    files = state_dir.glob("intervals/data/*/*/*.parquet")
    interval_files = [
        file
        for file in files
        if "untouched" in pq.read_table(file)["serial_no"].to_pylist()
    ]
    assert (len(reading_files), len(interval_files)) == (3, 2)
    for file in reading_files + interval_files:
        file.write_text("not parquet")


def test_load_processes_only_affected_products_and_days(spark, tmp_path, loads):
    tracker = SummaryTracker(spark, str(tmp_path / "state"))
    tracker.apply(1, loads[0])
    corrupt_unneeded_state_files(tmp_path / "state")
    with pytest.raises(ValueError, match="before load 2"):
        tracker.apply(3, loads[1])
    updated_df = tracker.apply(2, loads[1]).select(
        *PRODUCT_KEY, "avg_temp_a", "cnt_sensor_a"
    )
    assert_same_rows(
        updated_df, [("late reading", "m1", 31.0, 2), ("late end", "m1", 35.0, 2)]
    )
    assert_same_rows(
        tracker.former_rows(2).select("serial_no", "cnt_sensor_a"),
        [("late reading", 1), ("late end", 1)],
    )


def test_late_reading_appends_one_detail_row_without_scanning_old_readings(
    spark, tmp_path, loads
):
    tracker = DetailTracker(spark, str(tmp_path / "state"))
    tracker.apply(1, loads[0])
    corrupt_unneeded_state_files(tmp_path / "state")
    written_df = tracker.apply(2, loads[1]).select("serial_no", "temp")
    assert_same_rows(
        written_df, [("late reading", 32.0), ("late end", 30.0), ("late end", 40.0)]
    )
    assert_same_rows(tracker.replaced(2), [("late end", "process_1", "m1")])


def test_long_backlog_writes_few_state_files_and_supports_updates(
    spark, tmp_path, loads
):
    hours = [
        (datetime(2025, 1, 1) + timedelta(hours=offset)).isoformat(timespec="hours")
        for offset in range(200)
    ]
    bounds = {"start": "00:00", "end": "00:05"}
    serials = {hour: hour for hour in hours} | {
        "2025-01-02T10": "late reading",
        "2025-01-03T10": "late end",
    }
    tables = {
        "process_events_raw": [
            (0, serial, "process_1", event_type, f"{hour}:{time}", "m1", None, None)
            for hour, serial in serials.items()
            for event_type, time in bounds.items()
        ],
        "sensor_a_raw": [
            (0, "A", f"{hour}:00:0{second}", temp, None, "m1", "RUNNING", None)
            for hour in hours
            for second, temp in ((5, 30.0), (7, 40.0))
        ],
    }
    (backlog,) = PlantTables(spark, write_tables(tmp_path / "backlog", tables)).loads()
    assert (
        SummaryTracker(spark, str(tmp_path / "state")).apply(1, backlog).count() == 200
    )
    assert len(list(tmp_path.glob("state/**/*.parquet"))) <= 16

    tracker = SummaryTracker(spark, str(tmp_path / "state"))
    updated_df = tracker.apply(2, loads[1]).select(
        *PRODUCT_KEY, "avg_temp_a", "cnt_sensor_a"
    )
    assert_same_rows(
        updated_df, [("late reading", "m1", 31.0, 2), ("late end", "m1", 35.0, 2)]
    )
    assert_same_rows(
        tracker.former_rows(2).select("serial_no", "cnt_sensor_a"),
        [("late reading", 1), ("late end", 1)],
    )
