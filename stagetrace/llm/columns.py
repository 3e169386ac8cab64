"""Column expressions shared by several operators."""

import string
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    translate,
    when,
)


def ascii_lower(text: Column) -> Column:
    """Lower-case only A to Z. Pure ASCII text uses `lower`, which is many times faster than `translate`."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def one_based_indices(count: Column) -> Column:
    """Return the integers 1 to `count`, or an empty array if `count` < 1, where `sequence` would count down."""
    return when(count > 0, sequence(lit(1), count)).otherwise(
        array().cast("array<int>")
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of `struct` as columns, replacing any input columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    fields = [col(temp_col)[name].alias(name) for name in field_names]
    return (
        df.withColumn(temp_col, struct)
        .drop(*field_names)
        .select("*", *fields)
        .drop(temp_col)
    )
