"""Analyze line stops: reasons, lost time, and sensor readings before and during each stop.

A stop is a stage with at least one event that has a non-null reason.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import MINUTE_MS, add_millis
from stagetrace.functions.text import reason_label
from stagetrace.model import INTERVAL_KEY, RUNNING, STAGES
from stagetrace.operators.ordered import (
    ROW_NUMBER,
    OrderedGroups,
    group_sum,
    running_sum,
)
from stagetrace.operators.quantiles import median, rank_values
from stagetrace.plans.products import (
    LENGTH_MS,
    READING_TOTALS,
    READINGS_IN_INTERVAL,
    filter_completed,
    pair_events,
    process_intervals,
    select_reading_points,
    summarize_stages,
    filter_well_formed,
)
from stagetrace.reports import report
from stagetrace.sources.readings import measure_name_expr, filter_attributable
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint


def compute_pre_stop_signature(
    intervals: DataFrame, readings: DataFrame, lookback_ms: int = MINUTE_MS
) -> DataFrame:
    """Compare each measure's mean in the lookback window before a stopped stage with the machine's overall mean.

    Both means use only readings with a running status.
    """
    stops = filter_completed(intervals).where(
        "has_reason_flag = 1 AND equipment_id IS NOT NULL"
    )
    lookback_windows = stops.selectExpr(
        *INTERVAL_KEY,
        "process_start",
        f"{add_millis('process_start', -lookback_ms)} AS prior_start",
        f"{add_millis('process_start', -1)} AS prior_end",
    )
    running_readings = select_reading_points(readings.where(f"status = '{RUNNING}'"))
    lookback_join = replace(READINGS_IN_INTERVAL, start="prior_start", end="prior_end")
    lookback_totals = lookback_join.totals(
        lookback_windows, running_readings, READING_TOTALS
    )
    keys = ["process", "equipment_id"]
    baselines = (
        filter_attributable(running_readings)
        .groupBy(keys)
        .agg(*named(baseline_1="avg(value_1)", baseline_2="avg(value_2)"))
    )
    stack_args = ", ".join(
        f"{measure_name_expr(n)}, process_start, coalesce(count_{n}, 0), try_divide(sum_{n}, count_{n}), baseline_{n}"
        for n in (1, 2)
    )
    return lookback_totals.join(baselines, keys, "left").selectExpr(
        *INTERVAL_KEY,
        f"stack(2, {stack_args}) AS (measure, process_start, prior_count, prior_mean, baseline_mean)",
    )


def rank_reasons(events: DataFrame) -> DataFrame:
    """Rank reason labels by the number of affected stages and compute their cumulative share of all stops."""
    stop_events = events.where("reason IS NOT NULL").selectExpr(
        f"{reason_label('reason')} AS reason_label", *INTERVAL_KEY
    )
    machine_counts = (
        stop_events.distinct()
        .groupBy("reason_label", "equipment_id")
        .agg(*named(stops="count(*)"))
    )
    reason_counts = machine_counts.groupBy("reason_label").agg(
        *named(rarity="-sum(stops)", stops="sum(stops)", machines="count(equipment_id)")
    )
    ranked = OrderedGroups.of(
        checkpoint(reason_counts), [], ["rarity", "reason_label"]
    ).scan(
        row_no=ROW_NUMBER,
        stops_so_far=running_sum("stops"),
        all_stops=group_sum("stops"),
    )
    return ranked.rows.selectExpr(
        "reason_label",
        "stops",
        "machines",
        "row_no",
        "stops_so_far / all_stops AS cumulative_share",
    )


def compare_reasons_with_sensors(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Count stages with a non-running sensor status per process and reason label (null if none was given)."""
    intervals = pair_events(events, reason_label=f"min({reason_label('reason')})")
    means = {
        f"avg_{measure}": f"avg(avg_{measure})"
        for stage in STAGES
        for measure in stage.measures
    }
    return (
        summarize_stages(intervals, readings, "reason_label")
        .groupBy("process", "reason_label")
        .agg(
            *named(
                stages="count(*)",
                confirmed_stages="count_if(has_non_running_status)",
                silent_stages="count_if(reading_count = 0)",
                **means,
            )
        )
    )


def compute_reliability_metrics(intervals: DataFrame) -> DataFrame:
    """Compute the stop count, longest stop-free streak and lost time per machine and stage.

    Lost time is measured against the median duration of stop-free stages.
    """
    keys = ["equipment_id", "process"]
    stages = checkpoint(
        filter_well_formed(intervals)
        .where("equipment_id IS NOT NULL")
        .selectExpr(
            *keys,
            "process_start",
            "serial_no",
            "has_reason_flag AS stopped",
            f"{LENGTH_MS} AS length_ms",
        )
    )
    # Gaps and islands: consecutive stop-free stages share the same cumulative stop count.
    numbered = (
        OrderedGroups.of(stages, keys, ["process_start", "serial_no"])
        .scan(streak_no=running_sum("stopped"))
        .rows
    )
    streaks = numbered.groupBy(*keys, "streak_no").agg(*named(clean="sum(1 - stopped)"))
    longest_streaks = streaks.groupBy(keys).agg(
        *named(longest_clean_streak="max(clean)")
    )

    duration_counts = checkpoint(
        stages.groupBy(*keys, "length_ms").agg(
            *named(clean="sum(1 - stopped)", stops="sum(stopped)")
        )
    )
    ranked = rank_values(
        duration_counts.where("clean > 0"), keys, "length_ms", weight="clean"
    )
    median_durations = ranked.groupBy(keys).agg(*named(normal_ms=median("length_ms")))
    lost_time = (
        duration_counts.join(median_durations, keys, "left")
        .groupBy(*keys, "normal_ms")
        .agg(
            *named(
                stages="sum(clean + stops)",
                lost_ms="sum(stops * greatest(length_ms - normal_ms, 0)) FILTER (WHERE normal_ms IS NOT NULL)",
                stops="sum(stops)",
            )
        )
    )
    return lost_time.join(longest_streaks, keys).select(
        *keys, "stages", "stops", "longest_clean_streak", "normal_ms", "lost_ms"
    )


@report
def pre_stop_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sensor readings in the minute before each stopped stage with the machine's baseline."""
    return compute_pre_stop_signature(
        process_intervals(spark, data_dir), PlantTables(spark, data_dir).readings()
    )


@report
def stop_reason_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stop reasons entered by controllers and operators, most frequent first."""
    return rank_reasons(PlantTables(spark, data_dir).events())


@report
def stop_reason_vs_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded stop reasons with sensor readings, including disturbances with no recorded reason."""
    tables = PlantTables(spark, data_dir)
    return compare_reasons_with_sensors(tables.events(), tables.readings())


@report
def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stop counts and lost time per machine and stage."""
    return compute_reliability_metrics(process_intervals(spark, data_dir))
