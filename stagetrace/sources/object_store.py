"""Read a live warehouse into the schemas of the `warehouse_objects` and `metadata_files` tables.

Spark's file listing skips empty objects and names that start with `_` or `.`, and collects the rest on the
driver. Directories are therefore listed on executors, using Arrow file systems (shared mounts, S3, GCS and HDFS).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagetrace.operators.frames import create_literal_df, union_all
from stagetrace.session import parallelism
from stagetrace.storage.files import Files
from stagetrace.storage.scratch import checkpoint

_ENTRY_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ltz"


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List all objects under `root` without opening them."""
    objects = _list_recursively(spark, root)
    return objects.selectExpr(
        "object_path", "size_bytes", "CAST(modified_at AS timestamp_ntz) AS modified_at"
    )


def read_metadata_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the location and contents of every Iceberg metadata file under `root`."""
    root_uri = Files(spark).uri(root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(root_uri)
        for file in (file for batch in batches for file in batch.to_pylist()):
            with fs.open_input_stream(file["path"]) as stream:
                body = stream.read().decode(errors="replace")
            yield pa.record_batch(
                {"metadata_location": [file["object_path"]], "body": [body]}
            )

    files = (
        _list_recursively(spark, root)
        .where("endswith(path, '.metadata.json')")
        .select("path", "object_path")
    )
    return files.repartition(parallelism(spark)).mapInArrow(
        read_files, "metadata_location string, body string"
    )


def _list_recursively(spark: SparkSession, root: str) -> DataFrame:
    """List files breadth-first, distributing each level's directories across executors."""
    files = Files(spark)
    root_uri = files.uri(root)
    root_path = FileSystem.from_uri(root_uri)[1]
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(root_uri)
        for directory in (
            directory for batch in batches for directory in batch["path"].to_pylist()
        ):
            entries = fs.get_file_info(FileSelector(directory, allow_not_found=True))
            columns = [
                [getattr(entry, name) for entry in entries]
                for name in ("path", "size", "mtime")
            ]
            yield pa.record_batch(columns, schema)

    listings = []
    pending_dirs = create_literal_df(spark, [(root_path,)], "path string")
    num_pending = 1
    while num_pending:
        repartitioned_df = pending_dirs.repartition(
            min(num_pending, parallelism(spark))
        )
        listings.append(
            checkpoint(repartitioned_df.mapInArrow(list_directories, _ENTRY_SCHEMA))
        )
        pending_dirs = listings[-1].where("size_bytes IS NULL").select("path")
        num_pending = pending_dirs.count()
    full_path = concat(
        lit(files.absolute(root)), expr(f"substring(path, {len(root_path) + 1})")
    )
    return (
        union_all(listings)
        .where("size_bytes IS NOT NULL")
        .withColumn("object_path", full_path)
    )
