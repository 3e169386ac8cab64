"""Scratch space for checkpoints and staging on storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stagetrace.session import is_local
from stagetrace.storage.files import Files, new_folder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stagetrace-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return new_folder(f"{shared_folder(spark)}/{prefix}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint that survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` like `checkpoint`, but as Parquet for compression, pruning and accurate size statistics."""
    path = work_folder(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet in the shared folder, and delete the files when the context exits.

    Unlike a checkpoint, this gives Spark accurate size statistics, so it can broadcast a small DataFrame
    and avoid shuffling the large side of a join.
    """
    staging_dir = work_folder(spark, "staged")
    try:
        rows.write.parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        Files(spark).remove_if_own(staging_dir)
