"""Helpers for combining DataFrames and controlling query optimization."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_FIELD_BYTES = 16
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it requires no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join on null-safe equality of `join_keys` and on `condition`, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        *(f"{key} <=> {right_key}" for key, right_key in right_keys.items()),
        f"({condition})",
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*right_keys.values())


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent the optimizer from pushing filters on `columns` (all, by default) down into `df`.

    A filter pushed below an expensive expression evaluates it a second time, and branches that push
    different filters into one input can no longer reuse its shuffle. Filters cannot be pushed through a
    generator, so the columns are wrapped in one that emits each row once. Nothing is materialized or shuffled.
    """
    if not columns:
        return df.selectExpr("inline(array(struct(*)))")
    columns_sql = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory broadcast size of a checkpointed DataFrame of scalars and arrays of scalars."""
    size_exprs = [f"{_FIELD_BYTES * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(
                f"coalesce({_FIELD_BYTES}L * array_size({name}) + octet_length(string({name})), 0)"
            )
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its estimated size is within `limit_bytes`.

    Larger inputs are returned unchanged, so that they use a shuffle join and adaptive execution splits skewed keys.
    """
    return broadcast(df) if estimate_size_bytes(df) <= limit_bytes else df


def spread(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the sources are too small for Spark to split across the cluster."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    source_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return (
        df.repartition(num_cores) if source_bytes < num_cores * _MIN_SPLIT_BYTES else df
    )
