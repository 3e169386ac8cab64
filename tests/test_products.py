"""Test the attribution rules against hand-calculated results."""

import pytest

from stagetrace.plans.products import (
    DETAIL_SCHEMA,
    SUMMARY_SCHEMA,
    product_sensor_detail,
    product_summary,
)
from tests.awkward_plant import write_tables
from tests.compare import assert_same_rows

EVENTS = [
    # A normal product, plus a third stage that is ignored.
    ("SN1", "process_1", "start", "10:00:00", "m1", None),
    ("SN1", "process_1", "end", "10:00:10", "m1", None),
    ("SN1", "process_2", "start", "10:00:12.900000", "m1", None),
    ("SN1", "process_2", "end", "10:00:17.100000", "m1", None),
    ("SN1", "process_3", "start", "10:00:00", "m1", "STOP_INCLUDED"),
    ("SN1", "process_3", "end", "10:00:20", "m1", None),
    # Repeated events widen the interval, and a reason alone is enough to flag a disturbance.
    ("SN2", "process_1", "start", "10:01:00", "m1", None),
    ("SN2", "process_1", "start", "10:01:02", "m1", None),
    ("SN2", "process_1", "end", "10:01:04", "m1", "STOP_INCLUDED"),
    ("SN2", "process_1", "end", "10:01:06", "m1", None),
    ("SN2", "process_2", "start", "10:01:08", "m1", None),
    ("SN2", "process_2", "end", "10:01:13", "m1", None),
    # Stage 2 without stage 1 produces detail rows but no summary row.
    ("SN3", "process_2", "start", "10:02:00", "m1", None),
    ("SN3", "process_2", "end", "10:02:05", "m1", None),
    # An interval that ends before it starts is kept, and the reason on an incomplete stage is ignored.
    ("SN4", "process_1", "start", "10:03:05", "m1", None),
    ("SN4", "process_1", "end", "10:03:00", "m1", None),
    ("SN4", "process_2", "end", "10:03:20", "m1", "STOP_INCLUDED"),
    # Stage 2 on a different machine is not joined to stage 1.
    ("SN5", "process_1", "start", "10:00:00", "m2", None),
    ("SN5", "process_1", "end", "10:00:06", "m2", None),
    ("SN5", "process_2", "start", "10:00:08", "m3", None),
    ("SN5", "process_2", "end", "10:00:14", "m3", "STOP_INCLUDED"),
    # This interval overlaps SN5, so one reading is attributed to both products.
    ("SN6", "process_1", "start", "10:00:04", "m2", None),
    ("SN6", "process_1", "end", "10:00:09", "m2", None),
    # An interval with no end event produces no rows.
    ("SN7", "process_1", "start", "10:00:00", "m2", None),
    # Readings are attributed to a null serial number, but its stages are not joined.
    (None, "process_1", "start", "10:00:05", "m1", None),
    (None, "process_1", "end", "10:00:05", "m1", None),
    (None, "process_2", "start", "10:05:00", "m1", None),
    (None, "process_2", "end", "10:05:05", "m1", ""),
]
SENSOR_A = [
    ("10:00:01", 30.0, 0.25, "m1", "RUNNING"),
    ("10:00:05", 32.0, 0.75, "m1", "RUNNING"),
    ("10:00:13", 25.0, 0.1, "m1", "IDLE"),
    ("10:00:05", None, 0.5, "m2", None),
    ("10:00:08", 25.0, 0.125, "m2", "IDLE"),
    ("10:00:08", 25.0, 0.125, "m2", "IDLE"),
]
SENSOR_B = [
    ("10:00:12.900000", 100.0, 8.0, "m1", "RUNNING"),
    ("10:00:17.100999", 104.0, 9.0, "m1", "RUNNING"),
    ("10:00:17.101000", 94.0, 6.5, "m1", "IDLE"),
    ("10:02:03", 110.0, 10.0, "m1", "RUNNING_WITH_DISTURBANCE"),
]


@pytest.fixture
def data_dir(tmp_path):
    day = "2026-03-22T"
    tables = {
        "process_events_raw": [
            (n, *row[:3], day + row[3], *row[4:], None) for n, row in enumerate(EVENTS)
        ],
        "sensor_a_raw": [
            (n, "A", day + time, *rest, None)
            for n, (time, *rest) in enumerate(SENSOR_A)
        ],
        "sensor_b_raw": [
            (n, "B", day + time, *rest, None)
            for n, (time, *rest) in enumerate(SENSOR_B)
        ],
    }
    return write_tables(tmp_path, tables)


def test_summary(spark, data_dir):
    summary_df = product_summary(spark, data_dir)
    assert ", ".join(map(" ".join, summary_df.dtypes)) == SUMMARY_SCHEMA
    stage_2_nulls = [None] * 5
    assert_same_rows(
        summary_df.drop(
            "process_1_start", "process_1_end", "process_2_start", "process_2_end"
        ),
        [
            ("SN1", "m1", 10, 31.0, 32.0, 0.5, 2, 4, 102.0, 104.0, 8.5, 2, False),
            ("SN2", "m1", 6, None, None, None, 0, 5, None, None, None, 0, True),
            ("SN4", "m1", -5, None, None, None, 0, *stage_2_nulls, False),
            ("SN5", "m2", 6, None, None, 0.5, 1, *stage_2_nulls, False),
            ("SN6", "m2", 5, 25.0, 25.0, 0.25, 3, *stage_2_nulls, True),
            (None, "m1", 0, 32.0, 32.0, 0.75, 1, *stage_2_nulls, False),
        ],
    )


def test_detail(spark, data_dir):
    detail_df = product_sensor_detail(spark, data_dir)
    assert ", ".join(map(" ".join, detail_df.dtypes)) == DETAIL_SCHEMA
    assert_same_rows(
        detail_df.select("serial_no", "sensor_type", "temp", "pressure"),
        [
            ("SN1", "A", 30.0, None),
            ("SN1", "A", 32.0, None),
            ("SN1", "B", None, 100.0),
            ("SN1", "B", None, 104.0),
            ("SN3", "B", None, 110.0),
            ("SN5", "A", None, None),
            ("SN6", "A", None, None),
            ("SN6", "A", 25.0, None),
            ("SN6", "A", 25.0, None),
            (None, "A", 32.0, None),
        ],
    )


@pytest.mark.parametrize("report", [product_summary, product_sensor_detail])
def test_plan_uses_only_equi_joins_and_prunes_unused_columns(
    spark, data_dir, report, capsys
):
    report(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    for operator in ("CartesianProduct", "NestedLoop", "Python", "SinglePartition"):
        assert operator not in plan
    for column in ("sensor_id", "arrived_at", "msg_id"):
        assert column not in plan
