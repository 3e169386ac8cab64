"""Create named tables in a Parquet warehouse and look up any table through the Spark catalog."""

import re
from dataclasses import asdict
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions.text import quote_identifier, quote_text
from stagetrace.storage.files import Files
from stagetrace.storage.versioned import DELETES_SUFFIX, TableSpec, VersionedTable

_PLAIN_NAME = re.compile(r"[a-z][a-z0-9_]*")
_LOCATION_PROPERTY = "stagetrace.location"


class TableNotFoundError(LookupError):
    def __init__(self, namespace: str, name: str, existing_tables: list[str]) -> None:
        super().__init__(
            f"The table {namespace}.{name} does not exist yet. Run the table job or a backfill first. "
            f"Tables in {namespace}: {', '.join(existing_tables) or 'none'}."
        )


class Table(Protocol):
    """Interface for a table that a job updates incrementally."""

    @property
    def version(self) -> int:
        """The latest committed version, or 0 before the first commit."""

    def commit(
        self, version: int, rows: DataFrame, replaced: DataFrame | None = None
    ) -> None:
        """Upsert `rows` unless the table has reached `version`. `replaced` holds their keys that already exist."""

    def read(self) -> DataFrame:
        """Return the current rows."""


class Catalog(Protocol):
    def create_table(
        self, namespace: str, name: str, spec: TableSpec, rows: DataFrame | None = None
    ) -> Table:
        """Create or replace the table, empty or with `rows` as version 1. Create the namespace if it is missing."""

    def open_table(self, namespace: str, name: str) -> Table:
        """Open the table at its latest version. Raise `TableNotFoundError` if it does not exist."""

    def tables(self) -> list[tuple[str, str]]:
        """Return the namespace and name of every table."""

    def attach(self) -> None:
        """Make every table queryable through Spark SQL in this session."""


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """List the tables and views in an optionally catalog-qualified namespace, or return [] if it is missing."""
    identifier = quote_identifier(*namespace.split("."))
    if not spark.catalog.databaseExists(identifier):
        return []
    return sorted(
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {identifier}").collect()
        if not row.isTemporary
    )


def read_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read a table's current rows by namespace and name."""
    return spark.table(_identifier(spark, namespace, name))


def find_stored_table(spark: SparkSession, namespace: str, name: str) -> VersionedTable:
    """Resolve a warehouse table's namespace and name to the underlying `VersionedTable`."""
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {_identifier(spark, namespace, name)}").collect()
    )
    if (location := properties.get(_LOCATION_PROPERTY)) is None:
        raise ValueError(f"{namespace}.{name} is not a table of a Parquet warehouse.")
    return VersionedTable(spark, location, _read_spec(spark, location))


def _identifier(spark: SparkSession, namespace: str, name: str) -> str:
    existing_tables = list_tables(spark, namespace)
    if name.lower() not in map(str.lower, existing_tables):
        raise TableNotFoundError(namespace, name, existing_tables)
    return quote_identifier(*namespace.split("."), name)


def _read_spec(spark: SparkSession, location: str) -> TableSpec:
    return TableSpec(**Files(spark).read_json(f"{location}/table.json"))


class _TableWithCommitStats(VersionedTable):
    """A versioned table that records write statistics in each commit for later inspection."""

    def _summarize(self, directory: str, partitions: list[str]) -> dict[str, Any]:
        """Return the record and file counts actually written, and the writer's streaming query or application ID."""
        counts = {
            f"{directory}/part={name}": len(
                self._files.names(f"{directory}/part={name}")
            )
            for name in partitions
        }
        data_counts = {
            path: count
            for path, count in counts.items()
            if not path.endswith(DELETES_SUFFIX)
        }
        sc = self.spark.sparkContext
        return {
            "records": (
                self.spark.read.schema("_version bigint").parquet(*data_counts).count()
                if data_counts
                else 0
            ),
            "data_files": sum(data_counts.values()),
            "delete_files": sum(counts.values()) - sum(data_counts.values()),
            "job_id": sc.getLocalProperty("sql.streaming.queryId") or sc.applicationId,
        }


class WarehouseTable(_TableWithCommitStats):
    """A versioned table registered in the Spark catalog.

    The Parquet table `<name>_segments` holds the stored rows. The view `<name>` exposes only the current ones,
    so SQL users never see superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        namespace: str,
        name: str,
    ) -> None:
        super().__init__(spark, location, spec)
        self._current = quote_identifier(namespace, name)
        self._segments = quote_identifier(namespace, f"{name}_segments")
        self._listed: dict[str, str] = {}
        if spark.catalog.tableExists(self._segments):
            # Dropping an external table keeps its files. A managed table was not created by this warehouse.
            if spark.catalog.getTable(self._segments).tableType != "EXTERNAL":
                raise ValueError(
                    f"The name {self._segments} is taken by a table that this warehouse did not create."
                )
            spark.sql(f"DROP TABLE {self._segments}")
        self._files.ensure_folder(f"{location}/data")
        spark.sql(
            f"CREATE TABLE {self._segments} ({spec.schema}, _version bigint, _commit bigint, _part string) "
            f"USING parquet PARTITIONED BY (_commit, _part) LOCATION {quote_text(f'{location}/data')}"
        )
        self._show_current_rows()

    def _add_segment(
        self, rows: DataFrame, version: int, parent: int | None, packed: bool
    ) -> None:
        # The Spark catalog requires one directory per partition.
        super()._add_segment(rows, version, parent, packed=False)
        self._show_current_rows()

    def _show_current_rows(self) -> None:
        commits = self.lineage()
        part_dirs = {
            f"PARTITION (_commit = {commit.number}, _part = {quote_text(name)})": f"{commit.segment}/part={name}"
            for commit in commits
            for name in commit.partitions
        }
        if added := part_dirs.keys() - self._listed.keys():
            clauses = (
                f"{part} LOCATION {quote_text(f'{self.location}/data/{part_dirs[part]}')}"
                for part in added
            )
            self.spark.sql(f"ALTER TABLE {self._segments} ADD {' '.join(clauses)}")

        commit_filter = (
            f"_commit >= {commits[0].number} AND _commit <= {commits[-1].number}"
            if commits
            else "false"
        )
        base_query = f"SELECT * FROM {self._segments} WHERE {commit_filter}"
        view_query = f"{base_query} AND NOT endswith(_part, '{DELETES_SUFFIX}')"
        if any(directory.endswith(DELETES_SUFFIX) for directory in part_dirs.values()):
            view_query = self._unreplaced(
                f"({view_query})",
                f"({base_query} AND endswith(_part, '{DELETES_SUFFIX}'))",
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._current} "
            f"TBLPROPERTIES ('{_LOCATION_PROPERTY}' = {quote_text(self.location)}) "
            f"AS SELECT {', '.join(self.columns)} FROM ({view_query})"
        )

        if dropped := self._listed.keys() - part_dirs.keys():
            self.spark.sql(f"ALTER TABLE {self._segments} DROP {', '.join(dropped)}")
        self._listed = part_dirs


class Warehouse:
    """A catalog of Parquet tables under `root`, each stored in `<namespace>/<table>/<generation>`.

    Replacing a table starts a new generation. Files from the previous generation are not deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = Files(spark)
        self.root = self._files.absolute(root)

    def create_table(
        self, namespace: str, name: str, spec: TableSpec, rows: DataFrame | None = None
    ) -> WarehouseTable:
        """Create or replace a table. If `rows` is given, the old table stays readable until the new one is complete."""
        table_dir = self._home(namespace, name)
        last_generation = max(map(int, self._files.names(table_dir)), default=0)
        location = f"{table_dir}/{last_generation + 1:06d}"
        if rows is not None:
            _TableWithCommitStats(self.spark, location, spec).commit(1, rows)
        self._files.create_json(f"{location}/table.json", asdict(spec))
        return self._register(namespace, name, location, spec)

    def open_table(self, namespace: str, name: str) -> WarehouseTable:
        location = self._current_location(namespace, name)
        if location is None:
            raise TableNotFoundError(
                namespace,
                name,
                [table for ns, table in self.tables() if ns == namespace],
            )
        return self._register(
            namespace, name, location, _read_spec(self.spark, location)
        )

    def attach(self) -> None:
        for namespace, name in self.tables():
            self.open_table(namespace, name)

    def tables(self) -> list[tuple[str, str]]:
        return [
            (namespace, name)
            for namespace in filter(_PLAIN_NAME.fullmatch, self._files.names(self.root))
            for name in filter(
                _PLAIN_NAME.fullmatch, self._files.names(f"{self.root}/{namespace}")
            )
            if self._current_location(namespace, name)
        ]

    def _home(self, namespace: str, name: str) -> str:
        for part in (namespace, name):
            if not _PLAIN_NAME.fullmatch(part):
                raise ValueError(
                    f"{part!r} is no valid name: use small letters, digits and underscores."
                )
        return f"{self.root}/{namespace}/{name}"

    def _current_location(self, namespace: str, name: str) -> str | None:
        """Return the location of the latest fully created generation, if any."""
        table_dir = self._home(namespace, name)
        locations = (
            f"{table_dir}/{generation}"
            for generation in reversed(self._files.names(table_dir))
        )
        return next(
            (
                location
                for location in locations
                if "table.json" in self._files.names(location)
            ),
            None,
        )

    def _register(
        self, namespace: str, name: str, location: str, spec: TableSpec
    ) -> WarehouseTable:
        namespace_dir = quote_text(f"{self.root}/{namespace}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {namespace_dir}"
        )
        return WarehouseTable(self.spark, location, spec, namespace, name)
