"""Check every report that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stagetrace.crosscheck import build_duckdb_sql, has_statement
from stagetrace.reports import all_reports
from tests.compare import assert_matches_sql

# Reports whose reference query has a different name because they share a result with another report or stream it.
_STATEMENT_NAMES = {
    "adhoc_sql_views": "disturbed_product_statuses",
    "broker_topic_transport": "topic_summary",
    "detail_incremental_replace": "product_sensor_detail",
    "detail_stream_job": "topic_detail",
    "job_resubmit": "topic_summary",
    "overview_dashboard_refresh": "topic_overview",
    "stored_summary_read": "product_summary",
    "stream_dashboard_counts": "dashboard_counts",
    "stream_intervals": "process_intervals",
    "stream_machine_runs": "machine_runs",
    "stream_machine_state": "machine_state",
    "stream_overdue_stages": "overdue_stages",
    "stream_sensor_minutes": "sensor_minutes",
    "stream_source_progress": "source_progress",
    "stream_stop_warnings": "stop_warnings",
    "summary_incremental_upsert": "product_summary",
    "summary_stream_job": "topic_summary",
    "summary_table_compaction": "product_summary",
    "summary_table_job": "topic_summary",
}
STATEMENTS = {
    **{name: name for name in all_reports() if has_statement(name)},
    **_STATEMENT_NAMES,
}
CASES = [
    *((name, "awkward") for name in STATEMENTS),
    *(
        (name, "plant")
        for name in (
            "product_summary",
            "product_sensor_detail",
            "inspect_tables",
            "table_history",
        )
    ),
    *(
        (name, "empty")
        for name in (
            "total_products",
            "defect_sensor_contrast",
            "summary_commit_history",
        )
    ),
    ("stream_source_progress", "empty"),
    ("machine_oee", "plant"),
]


@pytest.fixture(scope="module")
def checks(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since one report cannot saturate the cores on such small datasets."""
    dirs = {"awkward": awkward_dir, "plant": f"{data_root}/sf0.01", "empty": empty_dir}

    def check_report(name: str, dataset: str) -> None:
        assert_matches_sql(
            all_reports()[name](spark, dirs[dataset]),
            build_duckdb_sql(STATEMENTS[name]),
            dirs[dataset],
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(check_report, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_every_report_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_reports() if f"`{name}`" not in docs_text] == []
