"""Joins that keep partitions balanced when the join key is skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stagetrace.operators.frames import BROADCAST_LIMIT_BYTES, estimate_size_bytes
from stagetrace.storage.scratch import checkpoint

_MAX_SALTED_KEYS = 10_000
_ROWS_PER_SALT = 20_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_col: str,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Left-join `df` to `lookup`, which has one row per `key`. Null keys never match.

    The lookup table is broadcast if its estimated size fits. Otherwise this falls back to `salted_join`.
    """
    return materialized_lookup_join(
        df, checkpoint(lookup), key, salt_col, broadcast_bytes, rows_per_salt
    )


def materialized_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_col: str,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Like `lookup_join`, for a lookup table that is already materialized and therefore cheap to re-read."""
    if estimate_size_bytes(lookup) <= broadcast_bytes:
        return df.join(broadcast(lookup), key, "left")
    return salted_join(df, lookup, key, salt_col, rows_per_salt)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_col: str,
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Left-join with a shuffle, salting hot keys to avoid skew. `df` is read twice.

    The salt is derived from `salt_col`, which should have high cardinality within each hot key. The lookup rows
    for those keys are replicated once per salt.
    """
    hot_keys = (
        df.groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .where("_salts > 1")
    )
    hot_keys = broadcast(
        checkpoint(hot_keys.orderBy(desc("_salts")).limit(_MAX_SALTED_KEYS))
    )
    num_salts = coalesce("_salts", lit(1))
    salt_hash = xxhash64(salt_col)
    salt = when(col(key).isNull(), salt_hash).otherwise(pmod(salt_hash, num_salts))
    salted = df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(
        replicated.drop("_salts").hint("merge"), [key, "_salt"], "left"
    ).drop("_salt")
