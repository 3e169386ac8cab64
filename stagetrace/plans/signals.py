"""Analyze sensor time series: gaps, stuck sensors, status timelines and per-stage signal profiles."""

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import SECOND_MS, floor_time, millis_between
from stagetrace.functions.statistics import deviation
from stagetrace.model import INTERVAL_KEY, STAGE_1
from stagetrace.operators.ordered import OrderedGroups, running_max, running_sum
from stagetrace.operators.quantiles import median, rank_values
from stagetrace.plans.products import (
    READINGS_IN_INTERVAL,
    filter_completed,
    process_intervals,
)
from stagetrace.reports import report
from stagetrace.sources.readings import (
    TIME_ORDER,
    measure_name_expr,
    measure_values,
    filter_attributable,
)
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint

# Consecutive readings further apart than this count as a gap.
GAP_THRESHOLD_MS = 5 * SECOND_MS

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def find_gaps(
    readings: DataFrame, gap_threshold_ms: int = GAP_THRESHOLD_MS
) -> DataFrame:
    """Find gaps longer than `gap_threshold_ms` between consecutive readings per sensor and machine.

    A gap cannot fit within a time bucket of that size, so buckets are pre-aggregated to their first and last timestamps.
    """
    keys = ["sensor_type", "equipment_id"]
    buckets = (
        filter_attributable(readings)
        .groupBy(*keys, *named(period=floor_time("sensor_time", gap_threshold_ms)))
        .agg(*named(first_time="min(sensor_time)", last_time="max(sensor_time)"))
    )
    ordered = OrderedGroups.of(checkpoint(buckets.drop("period")), keys, ["last_time"])
    gaps = ordered.with_previous().rows.selectExpr(
        *keys,
        "previous.last_time AS gap_start",
        "first_time AS gap_end",
        f"{millis_between('gap_start', 'gap_end')} AS gap_ms",
    )
    return gaps.where(f"gap_ms > {gap_threshold_ms}")


def find_stuck_sensors(readings: DataFrame, min_streak_length: int = 10) -> DataFrame:
    """Find streaks of at least `min_streak_length` (two or more) consecutive identical values of a measure."""
    keys = ["equipment_id", "measure"]
    order_by = [*TIME_ORDER, "value"]
    ordered = OrderedGroups.of(
        measure_values(filter_attributable(readings)).select(*keys, *order_by),
        keys,
        order_by,
    ).with_previous()
    numbered = ordered.scan(
        streak_no=running_sum("int(NOT value <=> previous.value)")
    ).rows
    # Group only repeated values to avoid shuffling single-row streaks. min(previous) recovers the streak's first row.
    streaks = (
        numbered.where("value = previous.value")
        .groupBy(*keys, "streak_no")
        .agg(
            *named(
                opener="min(previous)",
                last_time="max(sensor_time)",
                readings="count(*) + 1",
            )
        )
    )
    return streaks.where(f"readings >= {min_streak_length}").selectExpr(
        *keys,
        "opener.msg_id AS first_msg_id",
        "opener.sensor_time AS first_time",
        "last_time",
        "opener.value AS stuck_value",
        "readings",
    )


def align_sensors(
    readings: DataFrame, tolerance_ms: int = GAP_THRESHOLD_MS
) -> DataFrame:
    """As-of join each sensor A reading to its machine's latest B reading, looking back at most `tolerance_ms`."""
    is_a = f"sensor_type = '{STAGE_1.sensor_type}' AS is_a"
    tagged_readings = filter_attributable(readings).selectExpr(
        "equipment_id", *TIME_ORDER, "value_1", "value_2", is_a
    )
    ordered = OrderedGroups.of(
        tagged_readings, ["equipment_id"], ["sensor_time", "is_a", "msg_id"]
    )
    forward_filled = ordered.scan(
        latest_b=running_max(
            "IF(is_a, NULL, struct(sensor_time, msg_id, value_1, value_2))"
        )
    ).rows
    is_within_tolerance = (
        f"{millis_between('latest_b.sensor_time', 'sensor_time')} <= {tolerance_ms}"
    )
    return (
        forward_filled.where("is_a")
        .selectExpr("*", f"IF({is_within_tolerance}, latest_b, NULL) AS partner")
        .selectExpr(
            "msg_id",
            "equipment_id",
            "sensor_time",
            "value_1 AS temp",
            "value_2 AS vibration",
            "partner.sensor_time AS b_time",
            "partner.value_1 AS pressure",
            "partner.value_2 AS current_value",
        )
    )


def sessionize_by_status(
    readings: DataFrame, gap_threshold_ms: int = GAP_THRESHOLD_MS
) -> DataFrame:
    """Sessionize readings per sensor and machine. A status change or a gap starts a new episode."""
    keys = ["sensor_type", "equipment_id"]
    statuses = filter_attributable(readings.where("status IS NOT NULL")).select(
        *keys, *TIME_ORDER, "status"
    )
    ordered = OrderedGroups.of(statuses, keys, [*TIME_ORDER, "status"]).with_previous()
    is_same_episode = f"status = previous.status AND {millis_between('previous.sensor_time', 'sensor_time')} <= {gap_threshold_ms}"
    numbered = ordered.scan(episode_no=running_sum(f"IF({is_same_episode}, 0, 1)")).rows
    return numbered.groupBy(*keys, "episode_no", "status").agg(
        *named(
            episode_start="min(sensor_time)",
            episode_end="max(sensor_time)",
            readings="count(*)",
        )
    )


def profile_stages(intervals: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the range, exact median, standard deviation and first and last values per stage and measure."""
    keys = [*INTERVAL_KEY, "measure"]
    completed_intervals = filter_completed(intervals).selectExpr(
        *INTERVAL_KEY, "process_start", "process_end"
    )
    points = readings.selectExpr(
        "process", "equipment_id", *TIME_ORDER, "value_1", "value_2"
    )
    attributed = checkpoint(
        READINGS_IN_INTERVAL.pairs(completed_intervals, points).drop(
            "process_start", "process_end"
        )
    )
    ranked = rank_values(
        measure_values(attributed), keys, "value", tie_break=["msg_id"]
    )
    return ranked.groupBy(keys).agg(
        *named(
            value_count="count(*)",
            min_value="min(value)",
            max_value="max(value)",
            median_value=median("value"),
            spread=deviation("value"),
            opening_value="min_by(value, struct(sensor_time, msg_id))",
            closing_value="max_by(value, struct(sensor_time, msg_id))",
        )
    )


def estimate_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per machine, measure and status using mergeable sketches."""
    aggregates = {}
    for n in (1, 2):
        aggregates[f"count_{n}"] = f"count(value_{n})"
        aggregates[f"q_{n}"] = (
            f"percentile_approx(value_{n}, array(0.01, 0.5, 0.99), {_QUANTILE_ACCURACY})"
        )
    stack_args = ", ".join(
        f"{measure_name_expr(n)}, status, count_{n}, q_{n}[0], q_{n}[1], q_{n}[2]"
        for n in (1, 2)
    )
    return (
        readings.groupBy("equipment_id", "process", "status")
        .agg(*named(**aggregates))
        .selectExpr(
            "equipment_id",
            f"stack(2, {stack_args}) AS (measure, status, value_count, p01, p50, p99)",
        )
        .where("value_count > 0")
    )


@report
def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each machine's sensor readings."""
    return find_gaps(PlantTables(spark, data_dir).readings())


@report
def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors stuck at a constant value, which silently distorts product averages."""
    return find_stuck_sensors(PlantTables(spark, data_dir).readings())


@report
def sensor_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one machine-state record with all four measures per sensor A reading."""
    return align_sensors(PlantTables(spark, data_dir).readings())


@report
def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a timeline of idle, running and disturbed episodes per machine."""
    return sessionize_by_status(PlantTables(spark, data_dir).readings())


@report
def stage_signal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary statistics per product, stage and measure."""
    return profile_stages(
        process_intervals(spark, data_dir), PlantTables(spark, data_dir).readings()
    )


@report
def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's normal range per machine and status, as a basis for alarm thresholds."""
    return estimate_percentiles(PlantTables(spark, data_dir).readings())
