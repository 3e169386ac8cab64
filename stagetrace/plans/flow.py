"""Production flow metrics: passes, lead times, bottlenecks, utilization and throughput."""

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import (
    DAY_MS,
    HOUR_MS,
    date_of,
    floor_time,
    start_of_day,
    millis_between,
)
from stagetrace.model import INTERVAL_KEY, PRODUCT_KEY, STAGE_1, STAGE_2, STAGES
from stagetrace.operators.frames import block_filter_pushdown
from stagetrace.operators.ordered import (
    OrderedGroups,
    WindowAggregate,
    preceding_max,
    running_sum,
)
from stagetrace.operators.quantiles import percentile, rank_values
from stagetrace.operators.ranges import RangeJoin, RangeAggregate
from stagetrace.plans.products import (
    IS_KNOWN_STAGE,
    LENGTH_MS,
    filter_completed,
    when_stage,
    process_intervals,
    summarize_stages,
    filter_well_formed,
)
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint

# 2**14 registers keep the standard error of a distinct count under 1%.
_SKETCH_BITS = 14

# A union over zero sketches returns an empty sketch of a different size, which must not be merged in.
_CUMULATIVE_HLL_UNION = WindowAggregate(
    "hll_union_agg",
    "sketch",
    merge="IF(hll_sketch_estimate({carried}) > 0, hll_union({carried}, {local}), {local})",
)


def split_passes(events: DataFrame) -> DataFrame:
    """Sessionize each interval into passes. A new pass begins at every start event that follows an end event."""
    boundary_events = events.where(
        f"{IS_KNOWN_STAGE} AND event_type IN ('start', 'end')"
    ).selectExpr(*INTERVAL_KEY, "event_time", "event_type = 'end' AS is_end", "msg_id")
    valid_events = block_filter_pushdown(boundary_events, "event_time").where(
        "event_time IS NOT NULL"
    )
    ordered = OrderedGroups.of(
        valid_events, INTERVAL_KEY, ["event_time", "is_end", "msg_id"]
    ).with_previous()
    numbered = ordered.scan(
        pass_no=running_sum("int(NOT is_end AND previous.is_end IS NOT FALSE)")
    ).rows
    return (
        numbered.where("pass_no > 0")
        .groupBy(*INTERVAL_KEY, *named(pass_no="int(pass_no)"))
        .agg(
            *named(
                pass_start="min(event_time)",
                pass_end="max(event_time) FILTER (WHERE is_end)",
            )
        )
        .selectExpr("*", f"{millis_between('pass_start', 'pass_end')} AS duration_ms")
    )


def summarize_passes(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute sensor statistics and both disturbance flags for each completed pass."""
    # Wrap the join key in a struct so that null serials and machine IDs compare equal.
    stage_key = f"struct({', '.join(INTERVAL_KEY)}) AS stage"
    passes = checkpoint(
        split_passes(events).where("pass_end IS NOT NULL").selectExpr("*", stage_key)
    )
    reasons = events.where(f"{IS_KNOWN_STAGE} AND reason IS NOT NULL").selectExpr(
        stage_key, "event_time"
    )
    range_join = RangeJoin(("stage",), "pass_start", "pass_end", at="event_time")
    flagged = range_join.totals(
        passes, reasons, {"has_reason_flag": RangeAggregate("max", "1")}
    ).fillna({"has_reason_flag": 0})
    renames = {"pass_start": "process_start", "pass_end": "process_end"}
    summaries = summarize_stages(
        checkpoint(flagged.drop("stage").withColumnsRenamed(renames)),
        readings,
        "pass_no",
    )
    return summaries.selectExpr(
        *INTERVAL_KEY,
        "pass_no",
        *(f"{process_col} AS {pass_col}" for pass_col, process_col in renames.items()),
        f"{LENGTH_MS} AS duration_ms",
        f"* EXCEPT ({', '.join([*INTERVAL_KEY, *renames.values()])}, pass_no, duration_sec)",
    )


def _pivot_completed_stages(intervals: DataFrame) -> DataFrame:
    """Return one row per product that completed both stages, with `start_1`, `end_1`, `start_2` and `end_2`."""
    stages = filter_completed(intervals).where(
        "serial_no IS NOT NULL AND equipment_id IS NOT NULL"
    )
    bound_exprs = {
        f"{bound}_{stage.number}": f"max({when_stage(stage, f'process_{bound}')})"
        for stage in STAGES
        for bound in ("start", "end")
    }
    return (
        stages.groupBy(*PRODUCT_KEY)
        .agg(*named(**bound_exprs))
        .where("start_1 IS NOT NULL AND start_2 IS NOT NULL")
    )


def lead_times(intervals: DataFrame) -> DataFrame:
    """Break each finished product's lead time into stage 1, wait and stage 2, and identify the slowest step."""
    return _pivot_completed_stages(intervals).selectExpr(
        *PRODUCT_KEY,
        f"{millis_between('start_1', 'end_1')} AS stage_1_ms",
        f"{millis_between('end_1', 'start_2')} AS wait_ms",
        f"{millis_between('start_2', 'end_2')} AS stage_2_ms",
        "stage_1_ms + wait_ms + stage_2_ms AS total_ms",
        """CASE greatest(stage_1_ms, wait_ms, stage_2_ms)
            WHEN stage_1_ms THEN 'stage_1' WHEN wait_ms THEN 'wait' ELSE 'stage_2'
        END AS slowest_step""",
    )


def count_handoffs(intervals: DataFrame, long_wait_ms: int = HOUR_MS) -> DataFrame:
    """Count direct handoffs from stage 1 on one machine to stage 2 on another, with wait time statistics.

    Serials are reused, so each stage 2 interval is paired with the serial's previous interval by start time.
    All handoffs are included. Waits over `long_wait_ms` and overlapping stages are also counted separately.
    """
    order_by = ["process_start", "process", "equipment_id", "process_end"]
    stages = filter_well_formed(intervals).where(
        "serial_no IS NOT NULL AND equipment_id IS NOT NULL"
    )
    lagged = (
        OrderedGroups.of(checkpoint(stages), ["serial_no"], order_by)
        .with_previous()
        .rows
    )
    transitions = lagged.where(
        f"previous.process = '{STAGE_1.process}' AND process = '{STAGE_2.process}'"
    ).selectExpr(
        "previous.equipment_id AS from_equipment_id",
        "equipment_id AS to_equipment_id",
        f"{millis_between('previous.process_end', 'process_start')} AS wait_ms",
    )
    by_route = transitions.where("from_equipment_id <> to_equipment_id").groupBy(
        "from_equipment_id", "to_equipment_id"
    )
    return by_route.agg(
        *named(
            products="count(*)",
            avg_wait_ms="avg(wait_ms)",
            max_wait_ms="max(wait_ms)",
            long_waits=f"count_if(wait_ms > {long_wait_ms})",
            negative_waits="count_if(wait_ms < 0)",
        )
    )


def duration_percentiles(intervals: DataFrame) -> DataFrame:
    """Compute exact percentiles of interval duration per machine and stage."""
    keys = ["equipment_id", "process"]
    histogram = (
        filter_well_formed(intervals)
        .groupBy(*keys, *named(length_ms=LENGTH_MS))
        .agg(*named(copies="count(*)"))
    )
    ranked = rank_values(checkpoint(histogram), keys, "length_ms", weight="copies")
    percentiles = {
        f"p{percent}_ms": percentile("length_ms", percent) for percent in (50, 90, 99)
    }
    return ranked.groupBy(keys).agg(
        *named(intervals="sum(copies)", **percentiles, max_ms="max(length_ms)")
    )


def count_in_progress(intervals: DataFrame) -> DataFrame:
    """Count products entering and leaving the plant per hour, with peak and end-of-hour work in progress (WIP)."""
    products = _pivot_completed_stages(intervals).where("start_1 < end_2")
    wip_events = products.selectExpr(
        "stack(2, start_1, 1, 0, end_2, 0, 1) AS (instant, entering, leaving)"
    )
    deltas = checkpoint(
        wip_events.groupBy("instant").agg(
            *named(entering="sum(entering)", leaving="sum(leaving)")
        )
    )
    wip_levels = (
        OrderedGroups.of(deltas, [], ["instant"])
        .scan(level=running_sum("entering - leaving"))
        .rows
    )
    hourly = wip_levels.selectExpr(
        "*",
        f"{floor_time('instant', HOUR_MS)} AS hour_start",
        # For a change exactly on the hour boundary, the prior level belongs to the previous hour.
        "IF(instant > hour_start, level - entering + leaving, 0) AS level_before",
    )
    return hourly.groupBy("hour_start").agg(
        *named(
            entered="sum(entering)",
            finished="sum(leaving)",
            peak_in_progress="max(greatest(level, level_before))",
            in_progress_at_end="max_by(level, instant)",
        )
    )


def busy_periods(passes: DataFrame) -> DataFrame:
    """Return non-overlapping busy periods per machine. `busy_from` skips any overlap with earlier passes."""
    completed = passes.where("equipment_id IS NOT NULL AND pass_end > pass_start")
    ordered = OrderedGroups.of(
        checkpoint(completed.select("equipment_id", "pass_start", "pass_end")),
        ["equipment_id"],
        ["pass_start", "pass_end"],
    )
    with_prior_end = ordered.scan(reached=preceding_max("pass_end")).rows
    return with_prior_end.selectExpr(
        "*", "greatest(pass_start, reached) AS busy_from"
    ).where("busy_from < pass_end")


def busy_time(passes: DataFrame) -> DataFrame:
    """Compute daily busy time and utilization per machine."""
    dates_expr = (
        f"explode(sequence({date_of('busy_from')}, {date_of('pass_end')})) AS work_date"
    )
    daily_periods = busy_periods(passes).selectExpr("*", dates_expr)
    overlap_ms = millis_between(
        f"greatest(busy_from, {start_of_day('work_date')})",
        f"least(pass_end, {start_of_day('date_add(work_date, 1)')})",
    )
    daily_totals = daily_periods.groupBy("equipment_id", "work_date").agg(
        *named(busy_ms=f"sum({overlap_ms})")
    )
    return daily_totals.where("busy_ms > 0").selectExpr(
        "*", f"busy_ms / {DAY_MS} AS utilization"
    )


def estimate_distinct_serials(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct serial counts per day, over a rolling window of `window_days`, and cumulatively.

    Events are scanned once to build one HyperLogLog sketch per day; longer periods are unions of those sketches.
    """
    serials = events.where("serial_no IS NOT NULL").selectExpr(
        "serial_no", f"{date_of('event_time')} AS event_date"
    )
    by_date = (
        block_filter_pushdown(serials, "event_date")
        .where("event_date IS NOT NULL")
        .groupBy("event_date")
    )
    daily = checkpoint(
        by_date.agg(
            *named(
                event_count="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(serial_no), {_SKETCH_BITS})",
            )
        )
    )
    cumulative = (
        OrderedGroups.of(daily, [], ["event_date"])
        .scan(to_date=_CUMULATIVE_HLL_UNION)
        .rows
    )
    window_ends = f"explode(sequence(event_date, date_add(event_date, {window_days - 1}))) AS event_date"
    rolling = (
        daily.selectExpr("sketch", window_ends)
        .groupBy("event_date")
        .agg(*named(recent="hll_union_agg(sketch)"))
    )
    return cumulative.join(rolling, "event_date").selectExpr(
        "event_date",
        "event_count",
        "hll_sketch_estimate(sketch) AS serials_day",
        f"hll_sketch_estimate(recent) AS serials_{window_days}_days",
        "hll_sketch_estimate(to_date) AS serials_to_date",
    )


@report
def stage_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals split into passes, so that separate runs of a reused serial are not merged."""
    return split_passes(PlantTables(spark, data_dir).events())


@report
def pass_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor statistics per stage pass, so that a reused serial does not mix two products' readings."""
    tables = PlantTables(spark, data_dir)
    return summarize_passes(tables.events(), tables.readings())


@report
def product_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead time per product, broken down into stage and wait times."""
    return lead_times(process_intervals(spark, data_dir))


@report
def stage_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes of products that changed machine between stages, which the summary shows as unfinished."""
    return count_handoffs(process_intervals(spark, data_dir))


@report
def stage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing time percentiles and maximum per machine and stage, for finding bottlenecks."""
    return duration_percentiles(process_intervals(spark, data_dir))


@report
def work_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of products concurrently in progress in the plant."""
    return count_in_progress(process_intervals(spark, data_dir))


@report
def machine_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily busy time and utilization per machine, counting overlapping time once."""
    return busy_time(stage_passes(spark, data_dir))


@report
def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct serial counts: daily, rolling 30-day and cumulative."""
    return estimate_distinct_serials(PlantTables(spark, data_dir).events())
