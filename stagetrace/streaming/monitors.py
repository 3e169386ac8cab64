"""Streaming production line monitors. Each maintains a table under its `folder`, and none drops late rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from stagetrace.functions import named
from stagetrace.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    add_millis,
    date_of,
    floor_time,
)
from stagetrace.model import IDLE, INTERVAL_KEY, STAGE_1, STAGE_2
from stagetrace.operators.ranges import RangeJoin
from stagetrace.operators.spans import merge_spans
from stagetrace.plans.products import IS_KNOWN_STAGE, when_stage, pair_events
from stagetrace.reports import report
from stagetrace.sources.readings import measure_name_expr, filter_attributable
from stagetrace.sources.tables import PlantTables
from stagetrace.storage.scratch import staged, work_folder
from stagetrace.storage.versioned import TableSpec, VersionedTable
from stagetrace.streaming.runtime import (
    COMMIT_INTERVAL,
    UNTIL_DRAINED,
    Job,
    for_each_batch,
    keep_current,
    with_watermark,
)

# A sensor A reading is high if it exceeds either threshold. Enough high readings in a window trigger a warning.
HIGH_TEMP = 33.0
HIGH_VIBRATION = 0.55
HIGH_READINGS_FOR_WARNING = 5

STAGE_DEADLINE_MS = 30 * SECOND_MS

# A longer gap between two readings ends a machine's run. Runs last minutes, so range join cells are sized to match.
RUN_GAP_MS = MINUTE_MS
_RUN_CELL_BITS = 18

# Runs are partitioned by start date. Those spanning more than one midnight go to a separate partition.
_LONG_RUN_PARTITION = "long"
_RUNS_TABLE = TableSpec(
    "equipment_id string, run_start timestamp_ntz, run_end timestamp_ntz, readings bigint, idle_readings bigint",
    keys=("equipment_id", "run_start"),
    partition=f"""IF(
        datediff({date_of("run_end")}, {date_of("run_start")}) > 1, '{_LONG_RUN_PARTITION}', string({date_of("run_start")})
    )""",
)
_UNFINISHED_TABLE = TableSpec(
    "serial_no string, process string, equipment_id string, process_start timestamp_ntz, process_end timestamp_ntz",
    keys=INTERVAL_KEY,
)
_CLOCK_TABLE = TableSpec("clock timestamp_ntz")


def start_intervals(
    events: DataFrame, folder: str, every: str | None = COMMIT_INTERVAL
) -> Job:
    """Pair events into stage intervals, upserting an interval whenever a new event arrives for it."""
    return keep_current(
        pair_events(with_watermark(events, "event_time")), INTERVAL_KEY, folder, every
    )


def start_sensor_minutes(
    readings: DataFrame, folder: str, every: str | None = COMMIT_INTERVAL
) -> Job:
    """Compute count, mean, min and max per machine, measure and minute. A sensor's two measures share a state row."""
    statistics = ("count", "avg", "min", "max")
    minute_stats = (
        filter_attributable(readings)
        .groupBy(
            "equipment_id",
            "process",
            *named(minute_start=floor_time("sensor_time", MINUTE_MS)),
        )
        .agg(
            *named(
                **{
                    f"{statistic}_{n}": f"{statistic}(value_{n})"
                    for n in (1, 2)
                    for statistic in statistics
                }
            )
        )
    )
    stack_args = ", ".join(
        f"{measure_name_expr(n)}, minute_start, count_{n}, avg_{n}, min_{n}, max_{n}"
        for n in (1, 2)
    )
    unpivoted = minute_stats.selectExpr(
        "equipment_id",
        f"stack(2, {stack_args}) AS (measure, minute_start, value_count, avg_value, min_value, max_value)",
    )
    return keep_current(
        unpivoted.where("value_count > 0"),
        ("equipment_id", "measure", "minute_start"),
        folder,
        every,
    )


def start_stop_warnings(
    sensor_a: DataFrame, folder: str, every: str | None = COMMIT_INTERVAL
) -> Job:
    """Flag 30-second sliding windows in which a machine's temperature or vibration was repeatedly high."""
    is_high = f"value_1 > {HIGH_TEMP}D OR value_2 > {HIGH_VIBRATION}D"
    window_stats = (
        filter_attributable(sensor_a)
        .groupBy(
            "equipment_id",
            window("sensor_time", "30 seconds", "10 seconds")["start"].alias(
                "window_start"
            ),
        )
        .agg(
            *named(
                readings="count(*)",
                high_readings=f"count_if({is_high})",
                first_high_time=f"min(IF({is_high}, sensor_time, NULL))",
            )
        )
    )
    # Counts never decrease, so a warning never needs to be retracted.
    warnings = window_stats.where(f"high_readings >= {HIGH_READINGS_FOR_WARNING}")
    return keep_current(warnings, ("equipment_id", "window_start"), folder, every)


def start_machine_state(
    readings: DataFrame, folder: str, every: str | None = COMMIT_INTERVAL
) -> Job:
    """Track the latest reading per machine and sensor, by event time rather than arrival time."""
    reading_struct = "struct(sensor_time, msg_id, value_1, value_2, status)"
    latest_readings = (
        filter_attributable(readings)
        .groupBy("equipment_id")
        .agg(
            *named(
                a=f"max({when_stage(STAGE_1, reading_struct)})",
                b=f"max({when_stage(STAGE_2, reading_struct)})",
            )
        )
    )
    machine_state = latest_readings.select(
        "equipment_id",
        *named(
            a_time="a.sensor_time",
            temp="a.value_1",
            vibration="a.value_2",
            a_status="a.status",
        ),
        *named(
            b_time="b.sensor_time",
            pressure="b.value_1",
            current_value="b.value_2",
            b_status="b.status",
        ),
    )
    return keep_current(machine_state, ("equipment_id",), folder, every)


def start_machine_runs(
    readings: DataFrame, folder: str, every: str | None = COMMIT_INTERVAL
) -> Job:
    """Sessionize each machine's readings into runs of continuous reporting.

    Spark's session windows either drop late rows or emit every session in every batch. Instead, each
    micro-batch is aggregated into partial runs, which are merged only with overlapping or adjacent stored runs.
    Partitions for unrelated dates are pruned.
    """
    spark = readings.sparkSession
    runs_table = VersionedTable(spark, f"{folder}/output", _RUNS_TABLE)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        if batch_id <= runs_table.version:
            return
        with staged(spark, _build_partial_runs(batch_df)) as partial_runs, staged(
            spark, _find_adjacent_runs(runs_table, partial_runs)
        ) as adjacent_runs:
            aggregations = {
                "readings": "sum(readings)",
                "idle_readings": "sum(idle_readings)",
            }
            runs_to_merge = partial_runs.unionByName(adjacent_runs)
            merged_runs = merge_spans(
                runs_to_merge,
                ["equipment_id"],
                "run_start",
                "run_end",
                RUN_GAP_MS,
                **aggregations,
            )
            runs_table.commit(batch_id, merged_runs, replaced=adjacent_runs)

    stream = filter_attributable(readings).select(
        "equipment_id", "sensor_time", "status"
    )
    return Job(
        for_each_batch(stream, process_batch, folder, every),
        runs_table.read,
        [runs_table],
    )


def _build_partial_runs(readings: DataFrame) -> DataFrame:
    """Build one partial run per machine and `RUN_GAP_MS` time bucket, since no run-ending gap fits in a bucket."""
    buckets = readings.groupBy(
        "equipment_id", *named(period=floor_time("sensor_time", RUN_GAP_MS))
    )
    return buckets.agg(
        *named(
            run_start="min(sensor_time)",
            run_end="max(sensor_time)",
            readings="count(*)",
            idle_readings=f"count_if(status = '{IDLE}')",
        )
    ).drop("period")


def _find_adjacent_runs(table: VersionedTable, partial_runs: DataFrame) -> DataFrame:
    """Return the stored runs within `RUN_GAP_MS` of any partial run.

    Partial runs are shorter than the gap, so checking their two endpoints is sufficient.
    """
    start_date = date_of(add_millis("run_start", -RUN_GAP_MS))
    end_date = date_of(add_millis("run_end", RUN_GAP_MS))
    days = (
        partial_runs.selectExpr(
            f"explode(sequence({start_date} - 1, {end_date})) AS day"
        )
        .distinct()
        .selectExpr("string(day)")
    )
    runs = table.read(
        wanted={_LONG_RUN_PARTITION, *(day for (day,) in days.collect())}.__contains__
    )
    padded_runs = runs.select(
        "*",
        *named(
            reach_start=add_millis("run_start", -RUN_GAP_MS),
            reach_end=add_millis("run_end", RUN_GAP_MS),
        ),
    )
    endpoints = partial_runs.selectExpr(
        "equipment_id", "explode(array(run_start, run_end)) AS edge"
    )
    range_join = RangeJoin(
        ("equipment_id",),
        "reach_start",
        "reach_end",
        at="edge",
        cell_bits=_RUN_CELL_BITS,
    )
    return range_join.pairs(padded_runs, endpoints).select(runs.columns).distinct()


def start_overdue_stages(
    events: DataFrame, folder: str, every: str | None = COMMIT_INTERVAL
) -> Job:
    """Track stages that ended after their deadline, or are still open when the latest event time is past it.

    Only open and late stages are stored. Whether an open stage is overdue is evaluated at read time,
    so event time can advance without rewriting any rows.
    """
    spark = events.sparkSession
    unfinished_table = VersionedTable(spark, f"{folder}/unfinished", _UNFINISHED_TABLE)
    clock_table = VersionedTable(spark, f"{folder}/clock", _CLOCK_TABLE)
    deadline = add_millis("process_start", STAGE_DEADLINE_MS)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        with staged(spark, batch_df) as intervals:
            started_stages = intervals.where(
                f"{IS_KNOWN_STAGE} AND process_start IS NOT NULL"
            )
            ended_on_time = f"(process_end <= {deadline}) IS TRUE"
            unfinished_table.commit(
                batch_id,
                started_stages.where(f"NOT ({ended_on_time})"),
                replaced=started_stages,
            )
            clock_table.commit(
                batch_id, intervals.selectExpr("max(last_event) AS clock")
            )

    def read_overdue_stages() -> DataFrame:
        stages = unfinished_table.read().withColumn(
            "clock", clock_table.read().selectExpr("max(clock)").scalar()
        )
        return stages.where(f"coalesce(process_end, clock) > {deadline}").selectExpr(
            "* EXCEPT (clock)",
            "IF(process_end IS NULL, 'still_open', 'ended_late') AS state",
        )

    query = for_each_batch(
        pair_events(events, last_event="max(event_time)"), process_batch, folder, every
    )
    return Job(query, read_overdue_stages, [unfinished_table, clock_table])


def _streaming_tables(spark: SparkSession, data_dir: str) -> PlantTables:
    return PlantTables(spark, data_dir, streaming=True)


@report
def stream_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available events and return each product's stage intervals."""
    return start_intervals(
        _streaming_tables(spark, data_dir).events(),
        work_folder(spark, "intervals"),
        UNTIL_DRAINED,
    ).result()


@report
def stream_sensor_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both sensor streams to one row per machine, measure and minute, for live charts."""
    readings = _streaming_tables(spark, data_dir).readings()
    return start_sensor_minutes(
        readings, work_folder(spark, "minutes"), UNTIL_DRAINED
    ).result()


@report
def stream_stop_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return early warnings of a line stop from the sensor A stream."""
    sensor_a = _streaming_tables(spark, data_dir).readings(STAGE_1)
    return start_stop_warnings(
        sensor_a, work_folder(spark, "warnings"), UNTIL_DRAINED
    ).result()


@report
def stream_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's latest measurements and statuses from both sensor streams."""
    readings = _streaming_tables(spark, data_dir).readings()
    return start_machine_state(
        readings, work_folder(spark, "board"), UNTIL_DRAINED
    ).result()


@report
def stream_machine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each machine was on and reporting, based on both sensor streams."""
    readings = _streaming_tables(spark, data_dir).readings()
    return start_machine_runs(
        readings, work_folder(spark, "runs"), UNTIL_DRAINED
    ).result()


@report
def stream_overdue_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stages in the event stream that did not end within 30 seconds of starting."""
    events = _streaming_tables(spark, data_dir).events()
    return start_overdue_stages(
        events, work_folder(spark, "overdue"), UNTIL_DRAINED
    ).result()
