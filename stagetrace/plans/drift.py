"""Detect deviations from a machine's baseline: gradual drift, sustained increases, outliers and level shifts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc

from stagetrace.functions import named
from stagetrace.functions.clock import date_of
from stagetrace.functions.statistics import deviation
from stagetrace.model import PRODUCT_KEY, STAGE_1
from stagetrace.operators.frames import broadcast_if_small, join_null_safe
from stagetrace.operators.ordered import (
    OrderedGroups,
    running_min,
    preceding_sum,
    running_sum,
)
from stagetrace.operators.quantiles import median, rank_values
from stagetrace.plans.products import first_stage_summaries
from stagetrace.reports import report
from stagetrace.sources.readings import TIME_ORDER, measure_values, filter_running
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint

SERIES_KEY = ("equipment_id", "measure")

# 3.5 standard deviations of a normal distribution, expressed in median absolute deviations (MADs).
OUTLIER_DEVIATIONS = 5.1891

# Relative tolerance for ties with the strongest shift, so summation order cannot affect the result.
_SHIFT_TIE_TOLERANCE = 1e-9


def compute_rolling_drift(first_stages: DataFrame, window_size: int = 10) -> DataFrame:
    """For each product, average its machine's levels over the last `window_size` products and all earlier ones."""
    stages = first_stages.where("equipment_id IS NOT NULL").selectExpr(
        *PRODUCT_KEY,
        "process_start AS process_1_start",
        *(f"avg_{measure}" for measure in STAGE_1.measures),
    )
    history_aggregates = {}
    for measure in STAGE_1.measures:
        history_aggregates[f"sum_{measure}"] = preceding_sum(f"avg_{measure}")
        history_aggregates[f"count_{measure}"] = preceding_sum(
            f"int(avg_{measure} IS NOT NULL)"
        )

    def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        return {
            f"recent_{measure}": avg(f"avg_{measure}").over(frame)
            for measure in STAGE_1.measures
        }

    ordered = OrderedGroups.of(
        checkpoint(stages), ["equipment_id"], ["process_1_start", "serial_no"]
    )
    return (
        ordered.scan(**history_aggregates)
        .slide(before=window_size - 1, after=0, columns=build_rolling_means)
        .selectExpr(
            *PRODUCT_KEY,
            "process_1_start",
            *(f"recent_{measure}" for measure in STAGE_1.measures),
            *(
                f"try_divide(sum_{measure}, count_{measure}) AS history_{measure}"
                for measure in STAGE_1.measures
            ),
        )
    )


def cusum_chart(
    readings: DataFrame, slack: float = 0.5, alarm_threshold: float = 5.0
) -> DataFrame:
    """Compute daily peak scores and alarm counts of a one-sided CUSUM chart per machine and measure.

    The score follows the recurrence `max(0, score + z - slack)`. This equals the cumulative sum of the
    steps minus its running minimum (capped at zero), which avoids row-by-row iteration.
    """
    values = measure_values(filter_running(readings))
    moments = (
        values.groupBy(*SERIES_KEY)
        .agg(*named(mean="avg(value)", spread=deviation("value")))
        .where("spread > 0")
    )
    steps = values.join(
        broadcast_if_small(checkpoint(moments)), list(SERIES_KEY)
    ).selectExpr(*SERIES_KEY, *TIME_ORDER, f"(value - mean) / spread - {slack} AS step")
    cumulative = OrderedGroups.of(steps, SERIES_KEY, TIME_ORDER).scan(
        height=running_sum("step")
    )
    scored = cumulative.scan(lowest=running_min("height")).rows.selectExpr(
        "*", "height - least(lowest, 0) AS score"
    )
    return scored.groupBy(*SERIES_KEY, *named(reading_date=date_of("sensor_time"))).agg(
        *named(
            readings="count(*)",
            peak_score="max(score)",
            alarms=f"count_if(score > {alarm_threshold})",
        )
    )


def _weighted_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    output_column: str,
    **aggregates: str,
) -> DataFrame:
    ranked = rank_values(df, keys, value_column, weight="copies")
    return broadcast_if_small(
        checkpoint(
            ranked.groupBy(*keys).agg(
                *named(**aggregates, **{output_column: median(value_column)})
            )
        )
    )


def find_outliers(
    readings: DataFrame, mad_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return values more than `mad_threshold` MADs from the median for their machine, measure and status."""
    keys = [*SERIES_KEY, "status"]
    values = measure_values(readings.where("equipment_id IS NOT NULL"))
    histogram = checkpoint(
        values.groupBy(*keys, "value").agg(*named(copies="count(*)"))
    )
    medians = _weighted_medians(histogram, keys, "value", "group_median")
    abs_deviations = join_null_safe(histogram, medians, keys).selectExpr(
        "*", "abs(value - group_median) AS distance"
    )
    group_stats = _weighted_medians(
        abs_deviations, keys, "distance", "group_mad", group_median="max(group_median)"
    )
    is_outlier = (
        f"group_mad > 0 AND abs(value - group_median) > {mad_threshold}D * group_mad"
    )
    return join_null_safe(values, group_stats, keys, condition=is_outlier).selectExpr(
        "measure",
        "msg_id",
        "equipment_id",
        "status",
        "sensor_time",
        "value AS reading_value",
        "group_median",
        "group_mad",
    )


def find_level_shifts(readings: DataFrame) -> DataFrame:
    """Find the date of the strongest change point in the mean, per machine and measure.

    Readings are pre-aggregated by day, so each window partition is bounded by the number of days.
    """
    daily = (
        measure_values(filter_running(readings))
        .groupBy(*SERIES_KEY, *named(shift_date=date_of("sensor_time")))
        .agg(
            *named(
                readings="count(*)",
                total="sum(value)",
                low="min(value)",
                high="max(value)",
            )
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    before_window = series_window.orderBy("shift_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = series_window.orderBy(desc("shift_date")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    splits = daily.select(
        *SERIES_KEY,
        "shift_date",
        F.sum("readings").over(before_window).alias("count_before"),
        (
            F.sum("total").over(before_window) / F.sum("readings").over(before_window)
        ).alias("mean_before"),
        F.sum("readings").over(after_window).alias("count_after"),
        (
            F.sum("total").over(after_window) / F.sum("readings").over(after_window)
        ).alias("mean_after"),
        (F.min("low").over(series_window) < F.max("high").over(series_window)).alias(
            "varies"
        ),
    )
    candidates = splits.where("count_before IS NOT NULL").selectExpr(
        "*",
        "IF(varies, pow(mean_after - mean_before, 2) * count_before * count_after, 0) AS strength",
    )
    return (
        candidates.withColumn("strongest", F.max("strength").over(series_window))
        .where(f"strength >= strongest * (1 - {_SHIFT_TIE_TOLERANCE})")
        .withColumn("earliest", F.min("shift_date").over(series_window))
        .where("shift_date = earliest")
        .drop("varies", "strength", "strongest", "earliest")
    )


@report
def rolling_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track temperature and vibration drift by comparing each product's rolling mean with its machine's history."""
    return compute_rolling_drift(first_stage_summaries(spark, data_dir))


@report
def cusum_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect small, sustained increases in temperature and vibration with a CUSUM chart per machine."""
    return cusum_chart(PlantTables(spark, data_dir).readings(STAGE_1))


@report
def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sensor values that are outliers for their machine and status."""
    return find_outliers(PlantTables(spark, data_dir).readings())


@report
def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each machine's strongest level shift while running, e.g. after damage or recalibration."""
    return find_level_shifts(PlantTables(spark, data_dir).readings())
