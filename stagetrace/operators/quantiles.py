"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's values in one task's memory. This module instead ranks the
values with a window that splits large groups, then selects the target ranks with ordinary aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stagetrace.operators.ordered import OrderedGroups, group_sum, running_sum


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str = "1",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add `last_rank`, the cumulative weight up to and including each row, and `group_size`, the group's total weight.

    Each row represents `weight` occurrences of its `value`. If duplicate values are not pre-aggregated,
    `tie_break` columns allow them to be split across tasks. `df` is read twice.
    """
    groups = OrderedGroups.of(df, keys, [value, *tie_break])
    return groups.scan(last_rank=running_sum(weight), group_size=group_sum(weight)).rows


def value_at_rank(value: str, rank: str) -> str:
    """Build a SQL aggregate over `rank_values` output for the value at the 1-based `rank`."""
    return f"min({value}) FILTER (WHERE last_rank >= {rank})"


def percentile(value: str, percent: int) -> str:
    """Build a SQL aggregate over `rank_values` output for the nearest-rank percentile."""
    return value_at_rank(value, f"(group_size * {percent} + 99) div 100")


def median(value: str) -> str:
    """Build a SQL aggregate over `rank_values` output for the median, averaging the middle two for even counts."""
    return f"({value_at_rank(value, '(group_size + 1) div 2')} + {value_at_rank(value, 'group_size div 2 + 1')}) / 2"
