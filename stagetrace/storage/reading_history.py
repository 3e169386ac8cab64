"""Full sensor reading history, laid out for lookups by machine and time range without a full scan."""

from bisect import bisect_left
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import (
    HOUR_MS,
    epoch_millis,
    floor_time,
    from_epoch_millis,
    hour_label,
)
from stagetrace.sources.readings import filter_attributable
from stagetrace.storage.versioned import TableSpec, VersionedTable

# Timestamps are stored as epoch milliseconds because Spark does not push TIMESTAMP_NTZ predicates down to Parquet.
_SPEC = TableSpec(
    "process string, equipment_id string, slot int, sensor_ms bigint, value_1 double, value_2 double, status string",
    partition=hour_label(from_epoch_millis("sensor_ms")),
    sort_by=("slot", "sensor_ms"),
)
# Filter machines by a hash bucket (slot) of their ID to bound the size of the IN list.
_MACHINE_SLOT = "pmod(hash(equipment_id), 4096) AS slot"
_MAX_FILTER_RANGES = 16

# Inclusive (start, end) bounds in epoch milliseconds.
Range = tuple[int, int]


class ReadingHistory:
    """Readings partitioned by hour and sorted by machine slot and time, with one version per load."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = VersionedTable(spark, location, _SPEC)

    def add(self, load_no: int, readings: DataFrame, packed: bool = False) -> None:
        df = filter_attributable(readings).selectExpr(
            "*", _MACHINE_SLOT, f"{epoch_millis('sensor_time')} AS sensor_ms"
        )
        self.table.commit(load_no, df, packed=packed)

    def during(
        self,
        intervals: DataFrame,
        start_col: str,
        end_col: str,
        up_to_load: int | None = None,
    ) -> DataFrame:
        """Return a superset of the readings for the machines and time ranges in `intervals`.

        Other hours are pruned before file listing, and Parquet statistics skip irrelevant data within each file.
        """
        slots, ranges = _compute_scan_bounds(intervals, start_col, end_col)
        pruned_df = self.table.stored_rows(
            wanted=lambda hour: _overlaps_hour(ranges, hour)
        )
        time_filters = [
            f"sensor_ms >= {lower} AND sensor_ms <= {upper}"
            for lower, upper in _coalesce_ranges(ranges)
        ]
        scan_filter = (
            f"slot IN ({', '.join(map(str, slots))}) AND ({' OR '.join(time_filters)})"
            if ranges
            else "false"
        )
        version_filter = "true" if up_to_load is None else f"_version <= {up_to_load}"
        return pruned_df.where(f"{scan_filter} AND {version_filter}").selectExpr(
            "* EXCEPT (slot, sensor_ms)",
            f"{from_epoch_millis('sensor_ms')} AS sensor_time",
        )


def _compute_scan_bounds(
    df: DataFrame, start: str, end: str
) -> tuple[list[int], list[Range]]:
    """Return the machine slots and the sorted, disjoint time ranges that cover the intervals in `df`.

    Only one row per slot and one per clock hour are collected to the driver.
    """
    bucketed_df = df.where(f"{start} <= {end}").selectExpr(
        "*", _MACHINE_SLOT, f"{floor_time(start, HOUR_MS)} AS hour"
    )
    grouped = bucketed_df.groupingSets([["slot"], ["hour"]], "slot", "hour")
    bound_exprs = named(
        first=epoch_millis(f"min({start})"), last=epoch_millis(f"max({end})")
    )
    group_bounds = grouped.agg(*bound_exprs).drop("hour").collect()
    ranges: list[Range] = []
    for lower, upper in sorted(
        (lower, upper) for slot, lower, upper in group_bounds if slot is None
    ):
        if ranges and lower <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(ranges[-1][1], upper))
        else:
            ranges.append((lower, upper))
    return [slot for slot, *_ in group_bounds if slot is not None], ranges


def _overlaps_hour(ranges: list[Range], hour: str) -> bool:
    hour_start_ms = (datetime.fromisoformat(hour) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )
    index = bisect_left(ranges, hour_start_ms, key=lambda bounds: bounds[1])
    return index < len(ranges) and ranges[index][0] < hour_start_ms + HOUR_MS


def _coalesce_ranges(ranges: list[Range]) -> list[Range]:
    """Merge `ranges` into at most `_MAX_FILTER_RANGES` ranges, preserving only the widest gaps."""
    if len(ranges) <= _MAX_FILTER_RANGES:
        return ranges
    gaps = sorted(
        ((left[1], right[0]) for left, right in pairwise(ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    ends, starts = zip(*sorted(gaps[: _MAX_FILTER_RANGES - 1]))
    return list(zip([ranges[0][0], *starts], [*ends, ranges[-1][1]]))
