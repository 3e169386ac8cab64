"""Overall equipment effectiveness (OEE): the share of a machine's planned time spent making good products."""

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import epoch_micros, epoch_millis
from stagetrace.model import PRODUCT_KEY, STAGE_1
from stagetrace.operators.frames import union_all
from stagetrace.operators.ordered import OrderedGroups, running_min, running_sum
from stagetrace.operators.spans import merge_spans
from stagetrace.plans.flow import busy_periods, stage_passes
from stagetrace.reports import report
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import checkpoint

_SHIFT_KEY = ("equipment_id", "shift_start")
_COUNTERS = ("products", "inspected", "passed")


def compute_oee(
    calendar: DataFrame, passes: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Compute availability, performance, quality and OEE per machine and planned shift.

    Busy time and product counts are running totals per machine, differenced between the start and end of
    each planned period. This avoids a range join between periods and passes.
    """
    passes = checkpoint(
        passes.where("equipment_id IS NOT NULL AND pass_end IS NOT NULL")
    )
    state_changes = busy_periods(passes).selectExpr(
        "equipment_id", "stack(2, busy_from, 1, pass_end, -1) AS (at, switch)"
    )
    products = _passes_with_verdicts(passes, inspections).selectExpr(
        "equipment_id",
        "pass_end AS at",
        "1 AS products",
        "int(good IS NOT NULL) AS inspected",
        "int(good) AS passed",
    )
    period_boundaries = _planned_periods(calendar).selectExpr(
        *_SHIFT_KEY,
        "ideal_cycle_ms",
        "stack(2, planned_start, -1, planned_end, 1) AS (at, sign)",
    )
    timeline = union_all([state_changes, products, period_boundaries]).fillna(
        0, ["switch", *_COUNTERS]
    )
    # Period ends are exclusive, so boundary rows sort before other rows with the same timestamp.
    timeline = checkpoint(
        timeline.selectExpr(
            "*", f"{epoch_millis('at')} AS ms", "sign IS NULL AS is_work"
        )
    )
    running_counts = {f"all_{name}": running_sum(name) for name in _COUNTERS}
    cumulative = OrderedGroups.of(timeline, ["equipment_id"], ["ms", "is_work"]).scan(
        is_busy=running_sum("switch"),
        switched_ms=running_sum("switch * ms"),
        **running_counts,
    )
    shifts = cumulative.rows.where("NOT is_work").groupBy(*_SHIFT_KEY)
    return shifts.agg(
        *named(
            planned_ms="sum(sign * ms)",
            run_ms="sum(sign * (is_busy * ms - switched_ms))",
            **{name: f"sum(sign * all_{name})" for name in _COUNTERS},
            ideal_cycle_ms="min(ideal_cycle_ms)",
        )
    ).selectExpr(
        "*",
        "try_divide(run_ms, planned_ms) AS availability",
        "try_divide(double(products) * ideal_cycle_ms, run_ms) AS performance",
        "try_divide(passed, inspected) AS quality",
        "IF(products = 0, 0D, availability * performance * quality) AS oee",
    )


def _planned_periods(calendar: DataFrame) -> DataFrame:
    """Merge overlapping planned periods within each shift."""
    valid_periods = calendar.where(
        "equipment_id IS NOT NULL AND planned_start < planned_end"
    )
    min_cycle_expr = "min(ideal_cycle_ms) FILTER (WHERE ideal_cycle_ms > 0)"
    return merge_spans(
        valid_periods,
        _SHIFT_KEY,
        "planned_start",
        "planned_end",
        ideal_cycle_ms=min_cycle_expr,
    )


def _passes_with_verdicts(passes: DataFrame, inspections: DataFrame) -> DataFrame:
    """As-of join each stage 1 pass to the first verdict at or after its end. `good` is null if there is none."""
    stage_1_passes = passes.where(f"process = '{STAGE_1.process}'").selectExpr(
        *PRODUCT_KEY, "pass_end"
    )
    verdicts = inspections.dropna(subset=[*PRODUCT_KEY, "is_defective", "inspected_at"])
    verdicts = verdicts.selectExpr(
        *PRODUCT_KEY, "struct(inspected_at, inspection_id, is_defective) AS verdict"
    )
    reverse_timeline = union_all([stage_1_passes, verdicts]).selectExpr(
        "*",
        f"-{epoch_micros('coalesce(pass_end, verdict.inspected_at)')} AS age",
        "verdict IS NULL AS is_pass",
    )
    with_next_verdict = OrderedGroups.of(
        reverse_timeline, PRODUCT_KEY, ["age", "is_pass"]
    ).scan(next_verdict=running_min("verdict"))
    return with_next_verdict.rows.where("is_pass").selectExpr(
        "*", "NOT next_verdict.is_defective AS good"
    )


@report
def machine_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OEE per machine and shift from availability, performance and first-pass yield."""
    tables = PlantTables(spark, data_dir)
    return compute_oee(
        tables.read("shift_calendar"),
        stage_passes(spark, data_dir),
        tables.inspections(),
    )
