"""Batch jobs for the summary table: backfill, catalog reads and incremental upserts."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from stagetrace.operators.frames import spread
from stagetrace.plans.audits import PUBLISHED_UNTIL
from stagetrace.plans.incremental import (
    DETAIL_TABLE,
    SUMMARY_TABLE,
    DetailTracker,
    SummaryTracker,
    Tracker,
)
from stagetrace.plans.products import pair_events, product_summary, summarize_products
from stagetrace.plans.topics import quarantine
from stagetrace.reports import report
from stagetrace.sources.messages import Load, decode_messages, drop_valid_payloads
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.catalog import Catalog, Table, Warehouse, read_table
from stagetrace.storage.scratch import staged, work_folder
from stagetrace.storage.versioned import TableSpec, VersionedTable

NAMESPACE = "plant"
SUMMARY_NAME = "product_summary"


def unique_namespace() -> str:
    """Return a unique namespace so that a report run cannot overwrite existing tables."""
    return f"{NAMESPACE}_{uuid.uuid4().hex}"


def backfill_summary(
    messages: DataFrame,
    catalog: Catalog,
    namespace: str,
    name: str,
    quarantine_dir: str,
    strict: bool = False,
) -> Table:
    """Build the summary from `messages` in a single batch and create or replace the table."""
    with staged(
        messages.sparkSession, drop_valid_payloads(decode_messages(spread(messages)))
    ) as records:
        quarantine(records, quarantine_dir, strict)
        load = Load.of(records)
        summary = summarize_products(pair_events(load.events), load.readings)
        return catalog.create_table(namespace, name, SUMMARY_TABLE, summary)


def _backfill_and_upsert(
    spark: SparkSession, data_dir: str, tracker_cls: type[Tracker], spec: TableSpec
) -> DataFrame:
    """Backfill a new table up to `PUBLISHED_UNTIL`, upsert all later arrivals as one load, and return its rows."""
    work_dir = work_folder(spark, "loads")
    table = VersionedTable(spark, f"{work_dir}/table", spec)
    tracker = tracker_cls(spark, f"{work_dir}/state")
    for version, load in enumerate(
        PlantTables(spark, data_dir).loads(PUBLISHED_UNTIL), start=1
    ):
        tracker.merge_into(table, version, load)
    return table.read()


@report
def stored_summary_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary to a named table and read it back through the catalog."""
    namespace = unique_namespace()
    warehouse = Warehouse(spark, work_folder(spark, "warehouse"))
    warehouse.create_table(
        namespace, SUMMARY_NAME, SUMMARY_TABLE, product_summary(spark, data_dir)
    )
    return read_table(spark, namespace, SUMMARY_NAME)


@report
def summary_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the summary table through June 2025, then merge all later arrivals as one incremental load."""
    return _backfill_and_upsert(spark, data_dir, SummaryTracker, SUMMARY_TABLE)


@report
def detail_incremental_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the detail table through June 2025, then merge all later arrivals as one incremental load."""
    return _backfill_and_upsert(spark, data_dir, DetailTracker, DETAIL_TABLE)
