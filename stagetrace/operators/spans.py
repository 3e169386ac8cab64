"""Merge overlapping or nearby time spans (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stagetrace.functions import named
from stagetrace.functions.clock import add_millis
from stagetrace.operators.ordered import OrderedGroups, preceding_max, running_max


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_ms: int = 0,
    **aggregates: str,
) -> DataFrame:
    """Merge spans with the same key that are at most `gap_ms` apart, computing `aggregates` per merged span.

    Every span must satisfy `start` <= `end`. `spans` is scanned twice.
    """
    with_max_end = OrderedGroups.of(spans, keys, [start, end]).scan(
        _reached=preceding_max(end)
    )
    is_within_gap = f"{start} <= {add_millis('_reached', gap_ms)}"
    labelled = with_max_end.scan(
        _opened=running_max(f"IF({is_within_gap}, NULL, {start})")
    ).rows
    merged = labelled.groupBy(*keys, "_opened").agg(
        *named(**{end: f"max({end})"}, **aggregates)
    )
    return merged.withColumnRenamed("_opened", start)
