"""Store the summary in an Iceberg REST catalog on object storage, so that other engines can read it.

Requires the Iceberg Spark runtime and AWS bundle on the classpath.
"""

from dataclasses import dataclass, field
from typing import Self
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions.text import quote_identifier
from stagetrace.storage.catalog import TableNotFoundError, list_tables
from stagetrace.storage.versioned import TableSpec

CATALOG_NAME = "lake"
_SETTING_PREFIX = "spark.stagetrace.catalog"
_KEYS_PROPERTY = "stagetrace.keys"
_VERSION_PROPERTY = "stagetrace.version"


class CatalogUnavailableError(ConnectionError):
    """Raised when the catalog cannot be loaded or does not respond."""


@dataclass(frozen=True)
class IcebergTable:
    """A table with one row per key. History, snapshots and maintenance are delegated to Iceberg."""

    spark: SparkSession
    identifier: str

    @property
    def version(self) -> int:
        return int(self._properties().get(_VERSION_PROPERTY, 0))

    def commit(
        self, version: int, rows: DataFrame, replaced: DataFrame | None = None
    ) -> None:
        """Upsert `rows`. `replaced` is ignored because the MERGE matches existing rows by key.

        If a crash occurs between the MERGE and the version update, the retry repeats the MERGE, which is idempotent.
        """
        if version <= self.version:
            return
        condition = " AND ".join(
            f"stored.{key} <=> new.{key}"
            for key in self._properties()[_KEYS_PROPERTY].split(",")
        )
        self.spark.sql(
            f"MERGE INTO {self.identifier} stored USING {{rows}} new ON {condition} "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
            rows=rows,
        )
        self.spark.sql(
            f"ALTER TABLE {self.identifier} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}')"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.identifier)

    def history(self) -> DataFrame:
        return self.spark.table(f"{self.identifier}.history")

    def snapshots(self) -> DataFrame:
        return self.spark.table(f"{self.identifier}.snapshots")

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect())


@dataclass(frozen=True)
class SqlCatalog:
    """A Spark SQL catalog registered as `name`, using the table format `provider`."""

    spark: SparkSession
    name: str = field(default=CATALOG_NAME, kw_only=True)
    provider: str = field(default="iceberg", kw_only=True)

    def attach(self) -> None:
        """Check connectivity by listing namespaces, failing fast with a clear error if the catalog is unreachable."""
        try:
            self._namespaces()
        except (PySparkException, Py4JJavaError) as error:
            cause = str(getattr(error, "java_exception", error)).partition("\n")[0]
            raise CatalogUnavailableError(
                f"The catalog {self.name} cannot be reached: {cause}"
            ) from error

    def create_table(
        self, namespace: str, name: str, spec: TableSpec, rows: DataFrame | None = None
    ) -> IcebergTable:
        table = self._define("CREATE OR REPLACE TABLE", namespace, name, spec)
        if rows is not None:
            table.commit(1, rows)
        return table

    def ensure_table(self, namespace: str, name: str, spec: TableSpec) -> IcebergTable:
        """Open the table, creating an empty one if it does not exist. An existing table is never replaced."""
        return self._define("CREATE TABLE IF NOT EXISTS", namespace, name, spec)

    def open_table(self, namespace: str, name: str) -> IcebergTable:
        self.attach()
        existing_tables = list_tables(self.spark, f"{self.name}.{namespace}")
        if name not in existing_tables:
            raise TableNotFoundError(namespace, name, existing_tables)
        return IcebergTable(self.spark, quote_identifier(self.name, namespace, name))

    def tables(self) -> list[tuple[str, str]]:
        self.attach()
        namespaces = self._namespaces()
        return [
            (ns, name)
            for ns in namespaces
            for name in list_tables(self.spark, f"{self.name}.{ns}")
        ]

    def _namespaces(self) -> list[str]:
        namespace_rows = self.spark.sql(
            f"SHOW NAMESPACES IN {quote_identifier(self.name)}"
        ).collect()
        return sorted(row[0].strip("`") for row in namespace_rows)

    def _define(
        self, statement: str, namespace: str, name: str, spec: TableSpec
    ) -> IcebergTable:
        self.attach()
        table = IcebergTable(self.spark, quote_identifier(self.name, namespace, name))
        properties = {
            "format-version": "2",
            "write.format.default": "parquet",
            "write.merge.mode": "merge-on-read",
            _KEYS_PROPERTY: ",".join(spec.keys),
            _VERSION_PROPERTY: "0",
        }
        props_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in properties.items()
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(self.name, namespace)}"
        )
        self.spark.sql(
            f"{statement} {table.identifier} ({spec.schema}) USING {self.provider} TBLPROPERTIES ({props_sql})"
        )
        return table


@dataclass(frozen=True)
class RestCatalog(SqlCatalog):
    """An Iceberg REST catalog at `uri` that stores its tables in `warehouse`.

    Set `endpoint` for a non-AWS, S3-compatible store. Without keys, the default AWS credential chain is used.
    """

    uri: str
    warehouse: str | None = None
    endpoint: str | None = None
    region: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        parsed_uri = urlsplit(self.uri)
        if parsed_uri.scheme not in ("http", "https") or not parsed_uri.hostname:
            raise ValueError(
                f"The catalog's URI must be an http or https address, not {self.uri!r}."
            )
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("Give both the access key and the secret key, or neither.")

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self | None:
        """The catalog described by the settings `spark.stagetrace.catalog.*`, if its `uri` is among them."""
        uri, *optional_args = (
            spark.conf.get(f"{_SETTING_PREFIX}.{setting}", None)
            for setting in (
                "uri",
                "warehouse",
                "endpoint",
                "region",
                "accessKey",
                "secretKey",
            )
        )
        return cls(spark, uri, *optional_args) if uri else None

    def settings(self) -> dict[str, str]:
        """Return the Spark settings that register the catalog under its `name`."""
        options = {
            "type": "rest",
            "uri": self.uri,
            "warehouse": self.warehouse,
            "io-impl": "org.apache.iceberg.aws.s3.S3FileIO",
            "s3.endpoint": self.endpoint,
            "s3.path-style-access": "true" if self.endpoint else None,
            "client.region": self.region,
            "s3.access-key-id": self.access_key,
            "s3.secret-access-key": self.secret_key,
        }
        prefix = f"spark.sql.catalog.{self.name}"
        catalog_conf = {
            f"{prefix}.{option}": value
            for option, value in options.items()
            if value is not None
        }
        return {prefix: "org.apache.iceberg.spark.SparkCatalog", **catalog_conf}

    def attach(self) -> None:
        for key, value in self.settings().items():
            self.spark.conf.set(key, value)
        super().attach()
