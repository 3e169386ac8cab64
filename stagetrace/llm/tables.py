"""Read Parquet tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages`, `embeddings` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
