"""Uniform sampling to a target size, for choosing range partition boundaries."""

from pyspark.sql import DataFrame

from stagetrace.storage.scratch import checkpoint

_ALWAYS_SAMPLED_ROWS = 1024
# The lower 33 bits of this ID hold the row index within the partition.
_ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` rows in a single pass, without counting the input first.

    Each partition keeps its first 1,024 rows and samples the rest with decreasing probability, so storage grows
    logarithmically with partition size. Sampled rows are weighted by inverse probability. The sum of the weights
    estimates the input row count, and a second, weighted sampling step makes the probabilities uniform. A partition
    is undersampled only if its share of the sample exceeds 1,024 rows.

    The sample depends on the partitioning, so it may influence a query plan but must never affect results.
    """
    weighted_df = df.selectExpr(
        "*",
        f"greatest(1D, ({_ROW_INDEX_IN_PARTITION} + 1) / {_ALWAYS_SAMPLED_ROWS}) AS _weight",
    )
    sampled_df = checkpoint(weighted_df.where("rand(0) * _weight < 1"))
    estimated_count = sampled_df.selectExpr("sum(_weight)").first()[0] or 1
    # Spark adds the partition index to the seed, so use a seed larger than any from the first sampling step.
    return sampled_df.where(
        f"rand({2**32}) * {estimated_count}D < _weight * {sample_size}"
    ).drop("_weight")
