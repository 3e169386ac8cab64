"""Inspect a lakehouse's catalog, Iceberg metadata files and object storage."""

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import StructType

from stagetrace.functions import named
from stagetrace.functions.clock import from_epoch_millis
from stagetrace.functions.text import quote_text, parse_integer
from stagetrace.operators.frames import create_literal_df
from stagetrace.operators.json_objects import with_json_object
from stagetrace.operators.ordered import ROW_NUMBER, OrderedGroups
from stagetrace.plans.incremental import SUMMARY_TABLE
from stagetrace.plans.stored import NAMESPACE, SUMMARY_NAME, unique_namespace
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.iceberg import RestCatalog, SqlCatalog
from stagetrace.storage.scratch import work_folder

log = logging.getLogger(__name__)

STORE_SCHEME = "s3://"
WAREHOUSE_ROOT = "s3://warehouse/"
SMALL_OBJECT_BYTES = 1024 * 1024

FOLDER_KEY = ("table_namespace", "table_name")
ENTRY_KEY = ("catalog_name", *FOLDER_KEY)
_ENTRY_COLUMNS = (
    *ENTRY_KEY,
    "iceberg_type AS entry_type",
    "metadata_location",
    "previous_metadata_location",
)

# Read schema for the required subset of an Iceberg metadata file. Field names match the JSON keys.
_METADATA_FIELDS = """
    `format-version` int,
    properties struct<`write.format.default` string>,
    `current-snapshot-id` bigint,
    snapshots array<struct<
        `snapshot-id` bigint, `parent-snapshot-id` bigint, `timestamp-ms` bigint, `manifest-list` string,
        summary struct<
            operation string, `added-records` string,
            `total-records` string, `total-data-files` string, `total-delete-files` string,
            `flink.max-committed-checkpoint-id` string, `flink.job-id` string
        >
    >>,
    `snapshot-log` array<struct<`timestamp-ms` bigint, `snapshot-id` bigint>>
"""


def list_entries(entries: DataFrame) -> DataFrame:
    """List the catalog's tables and views, with row numbers ordered by namespace, name and catalog."""
    numbered = OrderedGroups.of(entries, [], [*FOLDER_KEY, "catalog_name"]).scan(
        row_no=ROW_NUMBER
    )
    return numbered.rows.selectExpr("row_no", *_ENTRY_COLUMNS)


def ensure_summary_table(
    catalog: SqlCatalog, entries: DataFrame, namespace: str, name: str = SUMMARY_NAME
) -> DataFrame:
    """Attach `catalog`, create the summary table if it does not exist, and list the catalog's tables.

    Returns the full outer join of `entries` and the catalog's tables. `in_catalog` indicates whether the
    table exists in the catalog. Raises `CatalogUnavailableError` if the catalog is unreachable.
    """
    summary = catalog.ensure_table(namespace, name, SUMMARY_TABLE).read()
    if (
        summary.schema.simpleString()
        != StructType.fromDDL(SUMMARY_TABLE.schema).simpleString()
    ):
        raise ValueError(
            f"{namespace}.{name} exists in the catalog {catalog.name}, but it is no summary table."
        )
    tables = [(*table, table == (namespace, name)) for table in catalog.tables()]
    catalog_tables = create_literal_df(
        catalog.spark,
        tables,
        "table_namespace string, table_name string, is_summary boolean",
    )
    return entries.join(catalog_tables, list(FOLDER_KEY), "full").selectExpr(
        *ENTRY_KEY,
        f"{quote_text(catalog.name)} AS attached_catalog",
        "is_summary IS NOT NULL AS in_catalog",
        "is_summary IS TRUE AS is_summary_table",
    )


def _parse_metadata(files: DataFrame) -> DataFrame:
    """Parse the metadata JSON before any join to avoid shuffling the raw text."""
    return with_json_object(files, "metadata", "body", _METADATA_FIELDS).select(
        "metadata_location", "metadata"
    )


def report_snapshots(files: DataFrame) -> DataFrame:
    """Return each metadata file's format, along with the totals and writer of its current snapshot."""
    current_snapshot = "get(filter(metadata.snapshots, s -> s.`snapshot-id` = metadata.`current-snapshot-id`), 0)"
    return (
        _parse_metadata(files)
        .selectExpr("*", f"{current_snapshot}.summary AS summary")
        .selectExpr(
            "metadata_location",
            "metadata IS NOT NULL AS readable",
            "metadata.`format-version` AS format_version",
            "IF(readable, coalesce(metadata.properties.`write.format.default`, 'unknown'), NULL) AS file_format",
            "metadata.`current-snapshot-id` AS current_snapshot_id",
            "IF(readable, coalesce(array_size(metadata.snapshots), 0L), NULL) AS snapshot_count",
            f"{parse_integer('summary.`total-records`')} AS total_records",
            f"{parse_integer('summary.`total-data-files`')} AS total_data_files",
            f"{parse_integer('summary.`total-delete-files`')} AS total_delete_files",
            "summary.operation AS operation",
            f"{parse_integer('summary.`flink.max-committed-checkpoint-id`')} AS checkpoint_id",
            "summary.`flink.job-id` AS job_id",
        )
    )


def _filter_by_scheme(files: DataFrame, scheme: str) -> DataFrame:
    return files.where(col("metadata_location").startswith(scheme))


def _current_metadata(entries: DataFrame, files: DataFrame, scheme: str) -> DataFrame:
    return entries.join(
        _parse_metadata(_filter_by_scheme(files, scheme)), "metadata_location"
    )


def list_snapshots(
    entries: DataFrame, files: DataFrame, scheme: str = STORE_SCHEME
) -> DataFrame:
    """Return one row per snapshot in each registered table's current metadata file."""
    snapshots = _current_metadata(entries, files, scheme).selectExpr(
        *ENTRY_KEY, "inline(metadata.snapshots)"
    )
    return snapshots.selectExpr(
        *ENTRY_KEY,
        "`snapshot-id` AS snapshot_id",
        "`parent-snapshot-id` AS parent_id",
        f"{from_epoch_millis('`timestamp-ms`')} AS committed_at",
        "summary.operation AS operation",
        "`manifest-list` AS manifest_list",
        f"{parse_integer('summary.`added-records`')} AS added_records",
        f"{parse_integer('summary.`total-records`')} AS total_records",
    )


def _lineage(snapshot_graph: Column) -> Column:
    """Return each logged snapshot's parent and whether it is in the current snapshot's ancestry.

    Lookups in Spark maps and arrays are linear scans, which would make traversing the parent chain
    quadratic. A UDF with a Python dictionary keeps it linear.
    """

    def resolve_lineage(graph: dict) -> list[dict]:
        parent_by_id = dict(zip(graph["ids"] or [], graph["parents"] or []))
        parent_by_id.pop(None, None)
        ancestors, snapshot_id = set(), graph["current"]
        while snapshot_id in parent_by_id and snapshot_id not in ancestors:
            ancestors.add(snapshot_id)
            snapshot_id = parent_by_id[snapshot_id]
        return [
            {
                "parent": parent_by_id.get(logged_id),
                "is_ancestor": logged_id in ancestors,
            }
            for logged_id in graph["logged"] or []
        ]

    @arrow_udf("array<struct<parent bigint, is_ancestor boolean>>")
    def resolve_lineage_udf(graphs: pa.Array) -> pa.Array:
        return_type = pa.list_(
            pa.struct({"parent": pa.int64(), "is_ancestor": pa.bool_()})
        )
        return pa.array(
            [resolve_lineage(graph) for graph in graphs.to_pylist()], return_type
        )

    return resolve_lineage_udf(snapshot_graph)


def list_history(
    entries: DataFrame, files: DataFrame, scheme: str = STORE_SCHEME
) -> DataFrame:
    """List when each snapshot of a registered table became current and whether it was later rolled back."""
    snapshot_graph = """struct(
        metadata.snapshots.`snapshot-id` AS ids,
        metadata.snapshots.`parent-snapshot-id` AS parents,
        metadata.`current-snapshot-id` AS current,
        metadata.`snapshot-log`.`snapshot-id` AS logged
    )"""
    snapshot_logs = _current_metadata(entries, files, scheme).select(
        *ENTRY_KEY,
        *named(logged="metadata.`snapshot-log`"),
        _lineage(expr(snapshot_graph)).alias("lineage"),
    )
    return snapshot_logs.selectExpr(
        *ENTRY_KEY, "posexplode(arrays_zip(logged, lineage)) AS (position, step)"
    ).selectExpr(
        *ENTRY_KEY,
        "position + 1 AS log_no",
        f"{from_epoch_millis('step.logged.`timestamp-ms`')} AS made_current_at",
        "step.logged.`snapshot-id` AS snapshot_id",
        "step.lineage.parent AS parent_id",
        "step.lineage.is_ancestor AS is_current_ancestor",
    )


def locate_objects(objects: DataFrame, root: str = WAREHOUSE_ROOT) -> DataFrame:
    """Add each object's `kind`, plus its namespace and table from `<root><namespace>/<table>/` (null if unmatched)."""
    relative_path = f"IF(startswith(object_path, {quote_text(root)}), substring(object_path, {len(root) + 1}), NULL)"
    with_path_parts = objects.selectExpr(
        "*",
        f"split({relative_path}, '/', 4) AS _parts",
        "IF(size(_parts) >= 3 AND get(_parts, 0) <> '' AND get(_parts, 1) <> '', _parts, NULL) AS _folders",
    )
    return with_path_parts.selectExpr(
        *objects.columns,
        "get(_folders, 0) AS table_namespace",
        "get(_folders, 1) AS table_name",
        "IF(size(_folders) = 4 AND get(_folders, 2) IN ('data', 'metadata'), get(_folders, 2), 'other') AS kind",
    )


def summarize_object_inventory(
    objects: DataFrame, root: str = WAREHOUSE_ROOT
) -> DataFrame:
    return (
        locate_objects(objects, root)
        .groupBy(*FOLDER_KEY, "kind")
        .agg(
            *named(
                objects="count(*)",
                total_bytes="sum(size_bytes)",
                small_objects=f"count_if(size_bytes < {SMALL_OBJECT_BYTES})",
                last_modified="max(modified_at)",
            )
        )
    )


def find_orphan_objects(
    entries: DataFrame, objects: DataFrame, root: str = WAREHOUSE_ROOT
) -> DataFrame:
    """The objects that lie in no registered table's folder. Nothing is deleted."""
    orphans = locate_objects(objects, root).join(
        entries.select(*FOLDER_KEY).distinct(), list(FOLDER_KEY), "left_anti"
    )
    cause = "IF(table_name IS NULL, 'outside_tables', 'unregistered_table')"
    return orphans.selectExpr(*objects.columns, f"{cause} AS cause")


def list_table_objects(
    entries: DataFrame, objects: DataFrame, root: str = WAREHOUSE_ROOT
) -> DataFrame:
    """Return one row per object in each registered table's folder."""
    matched_objects = entries.join(locate_objects(objects, root), list(FOLDER_KEY))
    return matched_objects.select(*ENTRY_KEY, "kind", *objects.columns)


def inspect(
    entries: DataFrame,
    files: DataFrame,
    objects: DataFrame,
    root: str = WAREHOUSE_ROOT,
    scheme: str = STORE_SCHEME,
) -> DataFrame:
    """Return each catalog entry's current snapshot and object count, tolerating missing or unreadable metadata."""
    if entries.isEmpty():
        log.warning(
            "The catalog has no registered table, so there is nothing to inspect."
        )
    snapshots = report_snapshots(_filter_by_scheme(files, scheme))
    object_counts = (
        locate_objects(objects, root)
        .groupBy(*FOLDER_KEY)
        .agg(*named(object_count="count(*)"))
    )
    return (
        entries.join(snapshots, "metadata_location", "left")
        .join(object_counts, list(FOLDER_KEY), "left")
        .selectExpr(
            *_ENTRY_COLUMNS,
            "CASE readable WHEN true THEN 'ok' WHEN false THEN 'unreadable' ELSE 'missing' END AS metadata_state",
            *snapshots.drop("metadata_location", "readable").columns,
            "coalesce(object_count, 0) AS object_count",
        )
    )


@report
def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all registered tables and views, numbered by namespace and name."""
    return list_entries(PlantTables(spark, data_dir).read("catalog_entries"))


@report
def remote_catalog_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensure the summary table exists and list tables in the REST catalog, or the session catalog if none is set."""
    catalog = RestCatalog.from_session(spark)
    namespace = NAMESPACE
    if catalog is None:
        catalog = SqlCatalog(spark, name="spark_catalog", provider="parquet")
        namespace = unique_namespace()
        spark.sql(
            f"CREATE NAMESPACE {catalog.name}.{namespace} LOCATION {quote_text(work_folder(spark, 'catalog'))}"
        )
    return ensure_summary_table(
        catalog, PlantTables(spark, data_dir).read("catalog_entries"), namespace
    )


@report
def snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current snapshot of every metadata file, tolerating malformed JSON."""
    return report_snapshots(PlantTables(spark, data_dir).read("metadata_files"))


@report
def table_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots of every registered table."""
    tables = PlantTables(spark, data_dir)
    return list_snapshots(tables.read("catalog_entries"), tables.read("metadata_files"))


@report
def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot history of every registered table, including rollbacks."""
    tables = PlantTables(spark, data_dir)
    return list_history(tables.read("catalog_entries"), tables.read("metadata_files"))


@report
def table_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data, metadata and other objects per table folder, with sizes and small-file counts."""
    return summarize_object_inventory(
        PlantTables(spark, data_dir).read("warehouse_objects")
    )


@report
def table_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored objects of every registered table."""
    tables = PlantTables(spark, data_dir)
    return list_table_objects(
        tables.read("catalog_entries"), tables.read("warehouse_objects")
    )


@report
def orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored objects that belong to no registered table, such as the leftovers of dropped tables."""
    tables = PlantTables(spark, data_dir)
    return find_orphan_objects(
        tables.read("catalog_entries"), tables.read("warehouse_objects")
    )


@report
def inspect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered table's current snapshot totals, last commit and object count."""
    tables = PlantTables(spark, data_dir)
    return inspect(
        tables.read("catalog_entries"),
        tables.read("metadata_files"),
        tables.read("warehouse_objects"),
    )
