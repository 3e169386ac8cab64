"""Test reports on small boundary-case datasets against hand-calculated results."""

import json
from datetime import date, datetime, timedelta

import pytest

from stagetrace.reports import all_reports
from stagetrace.sources.tables import PlantTables
from stagetrace.streaming.landing import describe_archive
from tests.awkward_plant import write_tables
from tests.compare import assert_same_rows

HOUR, DAY = 3600, 86_400


def at(seconds: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(seconds=seconds)


def event(
    serial_no, stage_no, event_type, event_time, machine="m1", reason=None, arrives=None
) -> tuple:
    arrival_time = at(event_time if arrives is None else arrives)
    return (
        serial_no,
        f"process_{stage_no}",
        event_type,
        at(event_time).isoformat(),
        machine,
        reason,
        arrival_time,
    )


def stage(serial_no, stage_no, start, end, machine="m1", reason=None) -> list[tuple]:
    return [
        event(serial_no, stage_no, "start", start, machine),
        event(serial_no, stage_no, "end", end, machine, reason),
    ]


def reading(
    sensor_time, value=1.0, machine="m1", status="RUNNING", arrives=None
) -> tuple:
    raw_timestamp = "n/a" if sensor_time is None else at(sensor_time).isoformat()
    return (
        "probe",
        raw_timestamp,
        value,
        None,
        machine,
        status,
        at(sensor_time if arrives is None else arrives),
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_report(name: str, events=(), sensor_a=(), sensor_b=(), **tables):
        raw_tables = {
            "process_events_raw": events,
            "sensor_a_raw": sensor_a,
            "sensor_b_raw": sensor_b,
        }
        tables |= {
            table: [(msg_id, *row) for msg_id, row in enumerate(rows)]
            for table, rows in raw_tables.items()
        }
        return all_reports()[name](spark, write_tables(tmp_path, tables))

    return run_report


def test_new_pass_begins_at_first_start_after_end_event(run):
    events = [
        ("end", 0),
        ("start", 1),
        ("start", 2),
        ("end", 5),
        ("start", 5),
        ("end", 6),
        ("start", 9),
        ("end", 9),
    ]
    passes_df = run(
        "stage_passes",
        [event("a", 1, *event_args) for event_args in [*events, ("start", 20)]],
    )
    expected = [(1, at(1), at(6), 5000), (2, at(9), at(9), 0), (3, at(20), None, None)]
    assert_same_rows(passes_df.drop("serial_no", "process", "equipment_id"), expected)


def test_reused_serial_aggregates_readings_and_reasons_per_pass(run):
    events = [
        *stage(None, 1, 0, 5),
        *stage(None, 1, 100, 105),
        event(None, 1, "start", 200),
    ]
    events += [
        event(None, 1, "note", 50, reason="between the passes"),
        event(None, 1, "note", 105, reason=""),
    ]
    readings = [
        reading(0, 10.0),
        reading(5, 20.0, status="IDLE"),
        reading(5.001, 99.0),
        reading(200),
    ]
    passes_df = run("pass_summaries", events, readings)
    metrics_df = passes_df.select(
        "pass_no", "reading_count", "avg_temp", "has_non_running_status", "has_reason"
    )
    assert_same_rows(metrics_df, [(1, 2, 15.0, True, False), (2, 0, None, False, True)])


def test_work_in_progress_excludes_product_exiting_at_start_of_hour(run):
    intervals = {
        "a": (0, HOUR),
        "b": (10, 3 * HOUR + 1),
        "c": (HOUR, HOUR + 9),
        "no time at all": (20, 20),
    }
    events = []
    for serial_no, (entry_time, exit_time) in intervals.items():
        events += stage(serial_no, 1, entry_time, entry_time) + stage(
            serial_no, 2, exit_time, exit_time
        )
    expected = [(at(0), 2, 0, 2, 2), (at(HOUR), 1, 2, 2, 1), (at(3 * HOUR), 0, 1, 1, 0)]
    assert_same_rows(run("work_in_progress", events), expected)


def test_handoffs_are_counted_regardless_of_wait_time(run):
    events = [*stage("stays", 1, 0, 10), *stage("stays", 2, 11, 15)]
    for wait in (HOUR, 2 * HOUR, -3):
        events += stage(f"SN{wait}", 1, 0, 10) + stage(
            f"SN{wait}", 2, 10 + wait, 20 + wait, "m2"
        )
    assert_same_rows(
        run("stage_handoffs", events), [("m1", "m2", 3, 3_599_000.0, 7_200_000, 1, 1)]
    )


def test_downtime_counts_only_excess_over_median_uninterrupted_duration(run):
    cases = [
        (4, None),
        (6, None),
        (9, "JAM"),
        (1, ""),
        (4, None),
        (7, None),
        (-1, "ends before it starts"),
    ]
    events = stage("x", 1, 0, 5, "m2", "JAM")
    for minute, (duration, reason) in enumerate(cases):
        events += stage(
            f"SN{minute}", 1, 60 * minute, 60 * minute + duration, "m1", reason
        )
    expected = [
        ("m1", "process_1", 6, 2, 2, 5000.0, 4000.0),
        ("m2", "process_1", 1, 1, 0, None, None),
    ]
    assert_same_rows(run("machine_reliability", events), expected)


def test_oee_merges_overlapping_intervals_and_treats_ends_as_exclusive(run):
    shifts = [
        ("m1", 0, 60, 0),
        ("m1", 40, 100, 10_000),
        ("m1", 300, 200, 1),
        ("idle", 0, 10, None),
    ]
    calendar = [
        (i, name, at(0), at(start), at(end), cycle)
        for i, (name, start, end, cycle) in enumerate(shifts)
    ]
    events = (
        stage("on the start", 1, -5, 0)
        + stage("good", 1, 10, 30)
        + stage("good", 2, 20, 40)
    )
    events += stage("unseen", 1, 50, 60) + stage("on the end", 1, 90, 100)
    results = [("good", 29, True), ("good", 30, False), ("good", 31, True)]
    results += [("on the start", 1, True), ("unseen", 70, None)]
    inspections = [
        (i, serial_no, "m1", at(time), passed, None)
        for i, (serial_no, time, passed) in enumerate(results)
    ]
    expected = [
        ("m1", at(0), 100_000, 50_000, 3, 2, 1, 10_000, 0.5, 0.6, 0.5, 0.15),
        ("idle", at(0), 10_000, 0, 0, 0, 0, None, 0.0, None, None, 0.0),
    ]
    assert_same_rows(
        run(
            "machine_oee",
            events,
            shift_calendar=calendar,
            quality_inspections=inspections,
        ),
        expected,
    )


def test_message_is_late_only_when_delay_exceeds_commit_interval(run):
    events = [
        event("a", 1, "start", 0, arrives=8),
        event("a", 1, "end", 5),
        *stage("a", 2, 10, 20),
    ]
    events += [
        event("a", 1, "end", 5, arrives=30),
        event("a", 2, "note", 0, arrives=30.001),
        *stage("b", 2, 0, 5),
    ]
    sensor_a = [reading(5, arrives=30), reading(6, arrives=999)]
    sensor_b = [reading(20, arrives=45.0009)]
    expected = [("a", "m1", at(20), at(8), at(45.0009), 25_000, 1, 1)]
    assert_same_rows(
        run("summary_settling_times", events, sensor_a, sensor_b), expected
    )


def test_message_exactly_at_watermark_is_late(run):
    arrivals = [(10, 1), (9.001, 2), (9, 3), (None, 4), (11, 5), (7, DAY)]
    lateness_df = run(
        "watermark_lateness",
        sensor_a=[reading(time, arrives=arrival) for time, arrival in arrivals],
    )
    assert_same_rows(
        lateness_df.drop("source_table"),
        [(date(2025, 3, 1), 4, 1, 0), (date(2025, 3, 2), 1, 1, 3000)],
    )


def test_change_feed_omits_unchanged_rows(run):
    may, august = 61 * DAY, 153 * DAY
    events = [*stage("a", 1, 0, 5), event("a", 1, "end", 5, arrives=may)]
    events += [
        event("b", 1, "start", 60, arrives=may - 0.001),
        event("b", 1, "end", 65, arrives=may),
    ]
    changes_df = run("summary_change_feed", events, [reading(1, arrives=august)])
    expected = [
        (1, "insert", "a", 0),
        (2, "insert", "b", 0),
        (3, "update_before", "a", 0),
        (3, "update_after", "a", 1),
    ]
    assert_same_rows(
        changes_df.select("version", "change_type", "serial_no", "cnt_sensor_a"),
        expected,
    )


def test_rolled_back_snapshot_is_not_current_ancestor(run):
    parents = {2: 1, 3: 2, 4: 2}
    metadata = {
        "current-snapshot-id": 4,
        "snapshots": [
            {"snapshot-id": child, "parent-snapshot-id": parent}
            for child, parent in parents.items()
        ],
        "snapshot-log": [
            {"snapshot-id": snapshot_id} for snapshot_id in (1, 2, 3, 2, 4)
        ],
    }
    entries = [("c", "n", "t", "s3://m", None, "TABLE")]
    files = [("s3://m", json.dumps(metadata))]
    history_df = run("table_history", catalog_entries=entries, metadata_files=files)
    expected = [
        (1, 1, None, False),
        (2, 2, 1, True),
        (3, 3, 2, False),
        (4, 2, 1, True),
        (5, 4, 2, True),
    ]
    assert_same_rows(
        history_df.select("log_no", "snapshot_id", "parent_id", "is_current_ancestor"),
        expected,
    )


def test_table_objects_includes_only_paths_under_table_location(run):
    paths = ["n/t/data/a", "n/t/metadata/b", "n/t/data", "n/t_old/data/a", "n/t"]
    objects = [
        (f"s3://warehouse/{path}", size, at(0)) for size, path in enumerate(paths)
    ]
    objects_df = run(
        "table_objects",
        catalog_entries=[("c", "n", "t", None, None, None)],
        warehouse_objects=objects,
    )
    assert_same_rows(
        objects_df.select("kind", "size_bytes"),
        [("data", 0), ("metadata", 1), ("other", 2)],
    )


def test_reports_missing_offsets_and_archive_totals(spark, run, tmp_path):
    messages = [
        ("t", 0, 5, at(0), "é"),
        ("t", 0, 6, at(DAY - 1), None),
        ("t", 0, 9, at(DAY), None),
    ]
    messages += [("t", 1, 0, at(1), "")]
    health_df = run("topic_partition_health", topic_messages=messages)
    assert_same_rows(
        health_df, [("t", 0, 3, 5, 9, 2, 0.75), ("t", 1, 1, 0, 0, 0, 0.25)]
    )
    assert_same_rows(
        describe_archive(PlantTables(spark, str(tmp_path)).messages()),
        [
            ("t", date(2025, 3, 1), 3, 1, 2, at(0), at(DAY - 1)),
            ("t", date(2025, 3, 2), 1, 1, 0, at(DAY), at(DAY)),
        ],
    )


def test_less_frequent_machine_name_spelling_is_reported_as_variant(run):
    readings = [
        reading(0, machine=machine)
        for machine in ("m1", " M1", " M1", "m2", "m 1", None)
    ]
    assert_same_rows(
        run("machine_name_variants", stage("a", 1, 0, 5), readings),
        [(" M1", "m1", 0, 2)],
    )


def test_clock_faults_are_classified_by_ingestion_lag(run):
    lags = [0, 60, 60.001, 365 * DAY, 365 * DAY + 1, -0.001]
    readings = [reading(None, arrives=0), *(reading(0, arrives=lag) for lag in lags)]
    assert_same_rows(
        run("sensor_clock_health", sensor_a=readings),
        [("A", "m1", 7, 1, 1, 2, 1, 30_000.0)],
    )


def test_duplicate_reading_biases_reported_mean(run):
    readings = [
        reading(1, 10.0),
        reading(1, 10.0, arrives=99),
        reading(1, 40.0),
        reading(61, 5.0),
        reading(62, 5.0),
    ]
    df = run(
        "resend_impact", stage("a", 1, 0, 5) + stage("b", 1, 60, 65), readings
    ).drop("process", "equipment_id")
    assert_same_rows(
        df, [("a", 2, 1, "temp", 20.0, 25.0), ("a", 2, 1, "vibration", None, None)]
    )
