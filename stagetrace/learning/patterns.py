"""Discover recurring temperature and vibration patterns that precede line stops.

Time series are encoded symbolically (Lin et al., "A Symbolic Representation of Time Series", 2003)
instead of being compared pairwise. The lookback window before each first stage is split into a few
segments, and each segment is discretized relative to the machine's baseline. Pattern discovery then
reduces to counting symbol sequences.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import SECOND_MS, add_millis
from stagetrace.model import INTERVAL_KEY, PRODUCT_KEY, RUNNING, STAGE_1
from stagetrace.plans.products import (
    READING_TOTALS,
    READINGS_IN_INTERVAL,
    filter_completed,
    process_intervals,
    select_reading_points,
)
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint

# Roughly one product cycle, so each segment covers the processing of one earlier product.
STEP_MS = 16 * SECOND_MS
# A segment is high or low if its mean is more than this many standard deviations from the machine's baseline.
_DEVIATION_THRESHOLD = 0.5


def extract_precursor_patterns(
    intervals: DataFrame,
    sensor_a: DataFrame,
    num_segments: int = 3,
    segment_ms: int = STEP_MS,
) -> DataFrame:
    """Return each first stage with its `stopped` flag and one pattern per measure.

    Patterns list the oldest segment first, e.g. "normal normal high".
    """
    stages = filter_completed(intervals).where(
        f"process = '{STAGE_1.process}' AND equipment_id IS NOT NULL"
    )
    segments = stages.selectExpr(
        "*", f"explode(sequence(1, {num_segments})) AS steps_back"
    ).selectExpr(
        *INTERVAL_KEY,
        "has_reason_flag = 1 AS stopped",
        "steps_back",
        f"{add_millis('process_start', f'-steps_back * {segment_ms}')} AS step_start",
        f"{add_millis('step_start', segment_ms - 1)} AS step_end",
    )
    running_readings = select_reading_points(sensor_a.where(f"status = '{RUNNING}'"))
    totals = replace(READINGS_IN_INTERVAL, start="step_start", end="step_end").totals(
        segments, running_readings, READING_TOTALS
    )
    baselines = running_readings.groupBy("equipment_id").agg(
        *named(**{f"normal_{n}": f"avg(value_{n})" for n in (1, 2)}),
        *named(
            **{
                f"margin_{n}": f"{_DEVIATION_THRESHOLD} * stddev_pop(value_{n})"
                for n in (1, 2)
            }
        ),
    )
    symbols = totals.join(baselines, "equipment_id", "left").selectExpr(
        "*", *(f"{_discretize_step(n)} AS word_{n}" for n in (1, 2))
    )

    def pattern_sql(n: int) -> str:
        ordered_symbols = (
            f"max(IF(steps_back = {lag}, word_{n}, NULL))"
            for lag in range(num_segments, 0, -1)
        )
        return f"concat_ws(' ', {', '.join(ordered_symbols)})"

    return symbols.groupBy(*PRODUCT_KEY, "stopped").agg(
        *named(temp_shape=pattern_sql(1), vibration_shape=pattern_sql(2))
    )


def _discretize_step(n: int) -> str:
    return f"""CASE
        WHEN sum_{n} IS NULL THEN 'silent'
        WHEN sum_{n} / count_{n} > normal_{n} + margin_{n} THEN 'high'
        WHEN sum_{n} / count_{n} < normal_{n} - margin_{n} THEN 'low'
        ELSE 'normal'
    END"""


def rank_patterns(patterns: DataFrame, min_stops: int = 2) -> DataFrame:
    """Rank patterns with an above-baseline stop rate, most statistically significant first.

    A null pattern is a wildcard, so the measures are scored both individually and jointly. `lift` is the
    ratio of the pattern's stop rate to the overall rate, and `z_score` is the excess stops in standard errors.
    """
    # The cube has one row per symbol combination, so its size is bounded regardless of the number of stages.
    counts = checkpoint(
        patterns.cube("temp_shape", "vibration_shape").agg(
            *named(stages="count(*)", stops="count_if(stopped)")
        )
    )
    baseline_rate = counts.where(
        "temp_shape IS NULL AND vibration_shape IS NULL"
    ).selectExpr("stops / stages")
    scored = counts.withColumn("usual", baseline_rate.scalar()).selectExpr(
        "* EXCEPT (usual)",
        "stops / stages AS stop_rate",
        "try_divide(stop_rate, usual) AS lift",
        "try_divide(stops - stages * usual, sqrt(stages * usual * (1 - usual))) AS z_score",
    )
    return scored.where(f"stops >= {min_stops} AND lift > 1").selectExpr(
        "row_number() OVER (ORDER BY z_score DESC, temp_shape, vibration_shape) AS row_no",
        "*",
    )


@report
def pre_stop_pattern_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the temperature and vibration patterns that precede a stage 1 stop, most significant first."""
    sensor_a = PlantTables(spark, data_dir).readings(STAGE_1)
    return rank_patterns(
        extract_precursor_patterns(process_intervals(spark, data_dir), sensor_a)
    )
