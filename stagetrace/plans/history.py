"""Summary table history: rebuild versions from arrival times and read the changes made by each commit."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.model import INTERVAL_KEY, PRODUCT_KEY
from stagetrace.operators.frames import create_literal_df, union_all
from stagetrace.operators.ranges import merge_partial_aggregates
from stagetrace.plans.incremental import SUMMARY_TABLE
from stagetrace.plans.products import (
    IS_KNOWN_STAGE,
    READING_TOTALS,
    READINGS_IN_INTERVAL,
    combine_stages,
    filter_completed,
    pair_events,
    select_reading_points,
)
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables, arrived_before
from stagetrace.storage.scratch import checkpoint, staged, work_folder
from stagetrace.storage.versioned import VersionedTable

# Cutoff dates that split the plant data into the four quarterly loads committed by the reports.
QUARTER_STARTS = (date(2025, 5, 1), date(2025, 8, 1), date(2025, 11, 1))

# The remaining summary columns can only change if one of these does.
_CHANGE_TRACKING_COLUMNS = (
    "process_1_start",
    "process_1_end",
    "cnt_sensor_a",
    "process_2_start",
    "process_2_end",
    "cnt_sensor_b",
    "has_disturbance",
)


def revisions_by_load(
    events: DataFrame, readings: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Split the input into loads by arrival time and return the summary rows that each load adds or affects.

    A tracker produces the same rows incrementally. When all loads are available, this single pass over
    the readings is cheaper. `version` is the 1-based load number.
    """
    load_no_expr = " + ".join(
        ["1", *(f"int(NOT {arrived_before(cutoff)})" for cutoff in cutoffs)]
    )
    load_intervals = pair_events(
        events.where(IS_KNOWN_STAGE).selectExpr(
            "*", f"{load_no_expr} AS first_version"
        ),
        "first_version",
    )
    running_window = (
        f"OVER (PARTITION BY {', '.join(INTERVAL_KEY)} ORDER BY first_version)"
    )
    # An interval has one state row per load that contains events for it, valid until the next such load.
    states = load_intervals.selectExpr(
        *INTERVAL_KEY,
        f"min(process_start) {running_window} AS process_start",
        f"max(process_end) {running_window} AS process_end",
        f"max(has_reason_flag) {running_window} AS has_reason_flag",
        "first_version",
        f"lead(first_version - 1, 1, {len(cutoffs) + 1}) {running_window} AS last_version",
    )
    states = checkpoint(filter_completed(states))
    points = select_reading_points(readings, f"{load_no_expr} AS load_no")
    partial_totals = READINGS_IN_INTERVAL.partial_totals(
        states, points, READING_TOTALS, per=["load_no"]
    )
    deltas = (
        union_all([partial_totals, states])
        .groupBy(
            *states.columns, *named(counts_from="greatest(first_version, load_no)")
        )
        .agg(*merge_partial_aggregates(READING_TOTALS))
    )
    stages = (
        deltas.where("counts_from <= last_version")
        .selectExpr("*", "explode(sequence(counts_from, last_version)) AS version")
        .groupBy(*states.columns, "version")
        .agg(
            *merge_partial_aggregates(READING_TOTALS),
            *named(touched="max(version = counts_from)"),
        )
    )
    return (
        combine_stages(stages, "version", touched="max(touched)")
        .where("touched")
        .drop("touched")
    )


def commit_loads(
    table: VersionedTable,
    events: DataFrame,
    readings: DataFrame,
    cutoffs: Sequence[date],
) -> None:
    """Split the input into loads at `cutoffs` and commit each load as one version of a summary table."""
    with staged(table.spark, revisions_by_load(events, readings, cutoffs)) as revisions:
        for version in range(1, len(cutoffs) + 2):
            table.commit(version, revisions.where(f"version = {version}"))


def change_feed(table: VersionedTable) -> DataFrame:
    """Return a summary table's change data feed: inserts and before/after update images per readable version.

    Only rows written by the commits are read. After expiry, all rows of the oldest retained version count as inserts.
    """
    oldest = min(table.versions(), default=0)
    written = union_all(
        [
            table.read(oldest).selectExpr("*", f"{oldest}L AS _version"),
            table.written_after(oldest),
        ]
    )
    images = written.selectExpr(
        "int(_version) AS version",
        *PRODUCT_KEY,
        f"struct({', '.join(table.columns)}) AS new",
    )
    images = images.selectExpr(
        "*",
        f"lag(new) OVER (PARTITION BY {', '.join(PRODUCT_KEY)} ORDER BY version) AS old",
    )
    is_unchanged = " AND ".join(
        f"old.{column} <=> new.{column}" for column in _CHANGE_TRACKING_COLUMNS
    )
    unpivot_expr = (
        "stack(2, 'update_before', old, IF(old IS NULL, 'insert', 'update_after'), new)"
    )
    changes = images.where(f"NOT ({is_unchanged})").selectExpr(
        "version", f"{unpivot_expr} AS (change_type, product)"
    )
    return changes.where("product IS NOT NULL").select(
        "version", "change_type", "product.*"
    )


def list_versions(table: VersionedTable) -> DataFrame:
    """List each readable version with its parent, when it became current, and whether it is still current."""
    first_commits = {commit.version: commit for commit in reversed(table.commits)}
    rows = [
        (
            commit.version,
            commit.parent,
            datetime.fromisoformat(commit.committed_at),
            commit.version == table.version,
        )
        for commit in map(first_commits.get, table.versions())
    ]
    schema = "version int, parent_version int, made_current_at timestamp_ltz, is_current boolean"
    return create_literal_df(table.spark, rows, schema)


def commit_history(table: VersionedTable) -> DataFrame:
    """Return the readable versions of a summary table with their parents, commit times and row counts."""
    change_counts = named(
        added="count_if(change_type = 'insert')",
        updated="count_if(change_type = 'update_after')",
    )
    return (
        list_versions(table)
        .join(
            change_feed(table).groupBy("version").agg(*change_counts), "version", "left"
        )
        .selectExpr(
            "version",
            "parent_version",
            "made_current_at",
            # This unpartitioned window holds only one row per retained version.
            "coalesce(sum(added) OVER (ORDER BY version), 0) AS total_rows",
            "coalesce(added, 0) AS added_rows",
            "coalesce(updated, 0) AS updated_rows",
            "is_current",
        )
    )


def _quarterly_summary(spark: SparkSession, data_dir: str) -> VersionedTable:
    sources = PlantTables(spark, data_dir)
    table = VersionedTable(spark, work_folder(spark, "summary"), SUMMARY_TABLE)
    commit_loads(table, sources.events(), sources.readings(), QUARTER_STARTS)
    return table


@report
def summary_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit history of the quarterly loaded summary, with row counts."""
    return commit_history(_quarterly_summary(spark, data_dir)).drop("made_current_at")


@report
def summary_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly loaded summary as of version 2, for reproducing a past report."""
    return _quarterly_summary(spark, data_dir).read(version=2)


@report
def summary_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change data feed of product inserts and updates in the quarterly loaded summary."""
    return change_feed(_quarterly_summary(spark, data_dir))


@report
def summary_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly loaded summary after compacting its files and expiring old versions."""
    table = _quarterly_summary(spark, data_dir)
    table.compact()
    table.expire()
    return table.read()
