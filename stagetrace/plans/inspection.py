"""Read-only inspection of tables written by jobs, looked up by name."""

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stagetrace.operators.frames import create_literal_df
from stagetrace.plans.history import commit_history
from stagetrace.sources.object_store import list_objects
from stagetrace.storage.catalog import find_stored_table
from stagetrace.storage.versioned import VersionedTable

_COUNT_METRICS = ("records", "data_files", "delete_files")
_SNAPSHOT_SCHEMA = """
    commit_no int, snapshot_id bigint, parent_id bigint, committed_at timestamp_ntz, operation string,
    added_records bigint, added_data_files bigint, total_records bigint, total_data_files bigint,
    total_delete_files bigint, checkpoint_id bigint, job_id string
"""


def list_summary_snapshots(
    spark: SparkSession, namespace: str, table_name: str
) -> DataFrame:
    """List each commit of a summary table with its UTC timestamp, operation, and resulting record and file counts.

    The operation is `overwrite` if stored rows were replaced, `replace` for a compaction, and otherwise `append`.
    """
    table = find_stored_table(spark, namespace, table_name)
    row_counts = commit_history(table).selectExpr(
        "version AS checkpoint_id", "total_rows AS current_rows"
    )
    snapshots = create_literal_df(spark, _build_snapshot_rows(table), _SNAPSHOT_SCHEMA)
    return snapshots.join(row_counts, "checkpoint_id").select(
        "commit_no",
        "snapshot_id",
        "parent_id",
        "committed_at",
        "operation",
        "current_rows",
        "added_records",
        "added_data_files",
        *(f"total_{metric}" for metric in _COUNT_METRICS),
    )


def inspect_stored_table(
    spark: SparkSession, namespace: str, table_name: str
) -> DataFrame:
    """Return one row with the table's location, current totals, object storage usage and latest commit."""
    table = find_stored_table(spark, namespace, table_name)
    snapshots = _build_snapshot_rows(table)
    latest_snapshot = create_literal_df(spark, snapshots[-1:] or [()], _SNAPSHOT_SCHEMA)
    object_count, total_bytes = (
        list_objects(spark, table.location)
        .selectExpr("count(*)", "sum(size_bytes)")
        .first()
    )
    counts = {"snapshot_count": len(snapshots), "current_rows": table.read().count()}
    counts |= {
        f"total_{metric}": coalesce(f"total_{metric}", lit(0))
        for metric in _COUNT_METRICS
    }
    counts |= {"object_count": object_count, "total_bytes": total_bytes or 0}
    metadata = {
        "table_namespace": namespace,
        "table_name": table_name,
        "location": table.location,
        "file_format": "parquet",
    }
    return latest_snapshot.select(
        *(lit(value).alias(column) for column, value in metadata.items()),
        *(lit(value).cast("long").alias(column) for column, value in counts.items()),
        col("snapshot_id").alias("current_snapshot_id"),
        "operation",
        "checkpoint_id",
        "job_id",
    )


def _build_snapshot_rows(table: VersionedTable) -> list[tuple]:
    rows, totals = [], Counter()
    for commit in table.commits:
        added = {metric: commit.summary[metric] for metric in _COUNT_METRICS}
        totals = Counter(added) + (Counter() if commit.is_compaction else totals)
        operation = (
            "replace"
            if commit.is_compaction
            else "overwrite" if added["delete_files"] else "append"
        )
        committed_at = datetime.fromisoformat(commit.committed_at).replace(tzinfo=None)
        metadata = (
            commit.number,
            commit.number,
            commit.number - 1 or None,
            committed_at,
            operation,
        )
        counts = (
            added["records"],
            added["data_files"],
            *(totals[metric] for metric in _COUNT_METRICS),
        )
        rows.append((*metadata, *counts, commit.version, commit.summary["job_id"]))
    return rows
