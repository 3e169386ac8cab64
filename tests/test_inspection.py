"""Inspection results for a job's table must match what is stored on disk."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stagetrace.plans.incremental import SUMMARY_TABLE
from stagetrace.plans.inspection import inspect_stored_table, list_summary_snapshots
from stagetrace.storage.catalog import TableNotFoundError, Warehouse
from tests.awkward_plant import write_table

TABLE_IDENTIFIER = "inspected", "product_summary"


def event(serial: str, event_type: str, second: int) -> tuple:
    fields = {
        "serial_no": serial,
        "process": "process_1",
        "event_type": event_type,
        "equipment_id": "m1",
    }
    return (
        "process-events",
        0,
        0,
        None,
        json.dumps(fields | {"event_time_str": f"2025-01-01T10:00:{second:02d}"}),
    )


def test_inspect_missing_table_and_table_without_commits(spark, tmp_path):
    with pytest.raises(TableNotFoundError, match="does not exist yet"):
        inspect_stored_table(spark, "fresh", "t")
    Warehouse(spark, str(tmp_path)).create_table("fresh", "t", SUMMARY_TABLE)
    (table_info,) = inspect_stored_table(spark, "fresh", "t").collect()
    assert (
        table_info[3:9] == ("parquet", 0, 0, 0, 0, 0) and table_info[-4:] == (None,) * 4
    )
    assert list_summary_snapshots(spark, "fresh", "t").isEmpty()
