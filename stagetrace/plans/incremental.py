"""Incremental maintenance of the summary and detail tables, with support for arbitrarily late data.

No result is ever final: a late reading can fall in an old interval, and a late event can extend an interval over
old readings. A tracker therefore stores all readings partitioned by hour, and every interval twice: by serial
bucket for event lookups, and by time for reading lookups. A load scans only the partitions that its rows map to,
and reads historical readings only for the machines and time ranges that intervals newly cover. A bulk load, such
as a backlog, would write to thousands of partitions, so its output is packed into a few files.

Loads are numbered from 1, and every write is committed under the load number. Applying a load is idempotent:
a retry, after a crash at any point or after success, completes any missing writes without repeating the others.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from stagetrace.functions import named
from stagetrace.functions.clock import (
    DAY_MS,
    HOUR_MS,
    add_millis,
    date_of,
    epoch_millis,
    floor_time,
    hour_label,
)
from stagetrace.model import INTERVAL_KEY, PRODUCT_KEY, STAGE_1
from stagetrace.operators.frames import join_null_safe, union_all
from stagetrace.operators.ranges import RangeJoin, merge_partial_aggregates
from stagetrace.plans.products import (
    DETAIL_SCHEMA,
    IS_KNOWN_STAGE,
    READING_TOTALS,
    READINGS_IN_INTERVAL,
    SUMMARY_SCHEMA,
    attribute_readings,
    combine_stages,
    when_stage,
    pair_events,
    select_reading_points,
    aggregate_readings,
)
from stagetrace.session import meanwhile
from stagetrace.sources.messages import Load
from stagetrace.sources.readings import filter_attributable
from stagetrace.storage.catalog import Table
from stagetrace.storage.reading_history import ReadingHistory
from stagetrace.storage.scratch import staged
from stagetrace.storage.versioned import TableSpec, VersionedTable

SUMMARY_TABLE = TableSpec(SUMMARY_SCHEMA, PRODUCT_KEY)
# Detail rows have no unique key. When an interval's bounds change, all of its rows are replaced together.
DETAIL_TABLE = TableSpec(DETAIL_SCHEMA, INTERVAL_KEY)

# A stored interval is re-evaluated when an event arrives for its product, or when its machine has a new
# reading within its watch range, `watch_start` to `watch_end`.
_INTERVAL_STATE_SCHEMA = (
    "serial_no string, process string, equipment_id string, process_start timestamp_ntz, process_end timestamp_ntz, "
    "has_reason_flag int, watch_start timestamp_ntz, watch_end timestamp_ntz, was_complete boolean, filed_under string"
)
_TOTALS_STATE_SCHEMA = (
    "reading_count bigint, sum_1 double, count_1 bigint, max_1 double, sum_2 double, count_2 bigint, "
    "non_running boolean, revised boolean"
)
_TRIGGER_KEY = ("equipment_id", "_serial", "_period")
_PERIOD_BITS = 16
_MAX_WATCHED_PERIODS = 8

# Serials are sequential. Those that differ only in their last three characters share a partition, so
# the products in one load span few partitions.
_SERIAL_PARTITION_PREFIX = "serials-"
_SERIAL_PARTITION_EXPR = f"concat('{_SERIAL_PARTITION_PREFIX}', pmod(xxhash64(left(serial_no, length(serial_no) - 3)), 1024))"
# Watch ranges up to an hour use hourly partitions, those up to a day use daily ones, and longer ones go here.
_LONG_INTERVAL_PARTITION = "long"
# Holds intervals that a load matches but does not change. Later loads never read this partition.
_UNCHANGED_PARTITION = "unchanged"

# A load with at least this many rows, or distinct clock hours, is a bulk load.
_BULK_ROWS = 10_000
_BULK_HOURS = 24


def _is_bulk(load: Load) -> bool:
    """Return whether the state written by `load` should be packed. This affects file layout, not results."""
    timestamps = load.readings.selectExpr("sensor_time AS at").union(
        load.events.select("event_time")
    )
    hours = timestamps.selectExpr(hour_label("at")).take(_BULK_ROWS)
    return len(hours) == _BULK_ROWS or len(set(hours)) >= _BULK_HOURS


def _day_partition_expr(time_col: str) -> str:
    return f"string({date_of(time_col)})"


def _assign_state_partitions(state: DataFrame) -> DataFrame:
    """Explode each interval into one row per target partition, named in `filed_under`."""
    time_partitions = f"""CASE
        WHEN (watch_start <= watch_end) IS NOT TRUE THEN array()
        WHEN watch_end <= {add_millis("watch_start", HOUR_MS)}
            THEN array({hour_label("watch_start")}, {hour_label("watch_end")})
        WHEN watch_end <= {add_millis("watch_start", DAY_MS)}
            THEN array({_day_partition_expr("watch_start")}, {_day_partition_expr("watch_end")})
        ELSE array('{_LONG_INTERVAL_PARTITION}')
    END"""
    partitions = f"IF(changed, array_union({time_partitions}, array({_SERIAL_PARTITION_EXPR})), array('{_UNCHANGED_PARTITION}'))"
    return state.selectExpr("*", f"explode({partitions}) AS filed_under")


def _state_spec(extra_columns: str) -> TableSpec:
    return TableSpec(
        f"{_INTERVAL_STATE_SCHEMA}, {extra_columns}",
        partition="filed_under",
        sort_by=("equipment_id", "serial_no"),
    )


def _period(time_col: str) -> str:
    """Return a SQL expression that buckets `time_col` into numbered periods of about one minute."""
    return f"shiftright({epoch_millis(time_col)}, {_PERIOD_BITS})"


def _build_triggers(load: Load) -> DataFrame:
    """Build distinct triggers: an event yields one for its product, a reading two for its machine.

    A reading's triggers come with and without its period. `_folders` lists the partitions that hold the subscribers.
    """
    product_triggers = load.events.selectExpr(
        "equipment_id",
        "serial_no AS _serial",
        f"array({_SERIAL_PARTITION_EXPR}) AS _folders",
    )
    periods = filter_attributable(load.readings).selectExpr(
        "equipment_id",
        f"{_period('sensor_time')} AS period",
        f"{floor_time('sensor_time', HOUR_MS)} AS hour",
    )
    machine_triggers = periods.distinct().selectExpr(
        "equipment_id",
        "explode(array(period, NULL)) AS _period",
        f"array({hour_label('hour')}, {_day_partition_expr('hour')}, '{_LONG_INTERVAL_PARTITION}') AS _folders",
    )
    return union_all([product_triggers, machine_triggers]).distinct()


def _build_subscriptions(stored_intervals: DataFrame) -> DataFrame:
    """Return one row per stored interval and trigger key: its product, and its machine for each watched period.

    A watch range that spans too many periods subscribes to the machine's null-period trigger instead.
    """
    first_period = _period("watch_start")
    last_period = _period("watch_end")
    periods = f"""CASE
        WHEN {last_period} - {first_period} >= {_MAX_WATCHED_PERIODS} THEN array(NULL)
        WHEN {last_period} >= {first_period} THEN sequence({first_period}, {last_period})
        ELSE array()
    END"""
    subscriptions = stored_intervals.selectExpr(
        "*", f"posexplode(array_prepend({periods}, NULL)) AS (_position, _period)"
    )
    return subscriptions.selectExpr(
        "*", "IF(_position = 0, serial_no, NULL) AS _serial"
    )


class Tracker(ABC):
    """Persists intervals and readings under `folder` and computes the result rows that each load updates."""

    _state_columns: str
    _stored_totals: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._readings = ReadingHistory(spark, f"{folder}/readings")
        self._intervals = VersionedTable(
            spark, f"{folder}/intervals", _state_spec(self._state_columns)
        )

    @property
    def tables(self) -> tuple[VersionedTable, ...]:
        return self._readings.table, self._intervals

    def merge_into(self, table: Table, load_no: int, load: Load) -> None:
        """Upsert the rows that `load` adds or updates into `table` as version `load_no`."""
        if table.version < load_no:
            table.commit(load_no, self.apply(load_no, load), self.replaced(load_no))

    def apply(self, load_no: int, load: Load) -> DataFrame:
        """Ingest `load` and return the result rows that it adds or updates."""
        if load_no > self._intervals.version + 1:
            raise ValueError(
                f"Load {load_no} cannot be applied before load {self._intervals.version + 1}."
            )
        packed = _is_bulk(load)
        with meanwhile(
            self.spark, lambda: self._readings.add(load_no, load.readings, packed)
        ):
            self._revise_intervals(load_no, load, packed)
        return self._result(self._concerned_by(load_no), load_no, load.readings)

    @abstractmethod
    def replaced(self, load_no: int) -> DataFrame:
        """Return the keys of the result rows superseded by load `load_no`, which must already be applied."""

    @abstractmethod
    def _first_state(self, intervals: DataFrame, readings: DataFrame) -> DataFrame:
        """Build the initial state from the first load."""

    @abstractmethod
    def _next_state(self, candidates: DataFrame, readings: DataFrame) -> DataFrame:
        """Return the new state of the affected `candidates`, whether `changed` or not, given the load's `readings`."""

    @abstractmethod
    def _result(self, state: DataFrame, load_no: int, readings: DataFrame) -> DataFrame:
        """Build the new result rows from the affected `state` and the `readings` of load `load_no`."""

    def _revise_intervals(self, load_no: int, load: Load, packed: bool) -> None:
        incoming = pair_events(load.events.where(IS_KNOWN_STAGE))
        if self._intervals.version == 0:
            state = self._first_state(incoming, load.readings).selectExpr(
                "*", "false AS was_complete"
            )
            self._intervals.commit(
                load_no, _assign_state_partitions(state), packed=packed
            )
        elif self._intervals.version < load_no:
            with (
                staged(self.spark, _build_triggers(load)) as triggers,
                staged(self.spark, self._candidates(incoming, triggers)) as candidates,
            ):
                self._intervals.commit(
                    load_no,
                    _assign_state_partitions(
                        self._next_state(candidates, load.readings)
                    ),
                    packed=packed,
                )

    def _concerned_by(self, load_no: int) -> DataFrame:
        """Return the state written by load `load_no`, with one row per interval."""
        return self._intervals.written_by(
            load_no,
            lambda folder: folder.startswith(
                (_SERIAL_PARTITION_PREFIX, _UNCHANGED_PARTITION)
            ),
        )

    def _candidates(self, incoming: DataFrame, triggers: DataFrame) -> DataFrame:
        """Return the intervals that a load may affect, with their new bounds, previous bounds and stored totals.

        Only the triggers' partitions are read, and they are not shuffled if `triggers` is small enough to broadcast.
        """
        partitions = {
            partition
            for (partition,) in triggers.selectExpr("explode(_folders)")
            .distinct()
            .collect()
        }
        stored_intervals = self._intervals.stored_rows(wanted=partitions.__contains__)
        # Watch ranges only grow, so a trigger that matches a superseded row also matches the current one.
        triggered = join_null_safe(
            _build_subscriptions(stored_intervals), triggers, _TRIGGER_KEY, "left_semi"
        )
        by_interval = union_all([triggered, incoming]).groupBy(*INTERVAL_KEY)
        return by_interval.agg(
            *named(
                former_start="max_by(process_start, _version)",
                former_end="max_by(process_end, _version)",
                former_reason_flag="max_by(has_reason_flag, _version)",
                process_start="min(process_start)",
                process_end="max(process_end)",
                has_reason_flag="max(has_reason_flag)",
                **{name: f"max_by({name}, _version)" for name in self._stored_totals},
            )
        ).selectExpr(
            "*",
            "former_start IS NOT NULL AND former_end IS NOT NULL AS was_complete",
            """NOT (process_start <=> former_start AND process_end <=> former_end
                    AND has_reason_flag <=> former_reason_flag) AS revised""",
        )


class SummaryTracker(Tracker):
    """Maintains the product summary. Totals are accumulated incrementally, so no reading is aggregated twice."""

    _state_columns = _TOTALS_STATE_SCHEMA
    _stored_totals = tuple(READING_TOTALS)

    def replaced(self, load_no: int) -> DataFrame:
        was_in_summary = f"max({when_stage(STAGE_1, 'was_complete')})"
        products = combine_stages(
            self._concerned_by(load_no),
            revised="max(revised)",
            was_listed=was_in_summary,
        )
        return products.where("revised AND was_listed").select(*PRODUCT_KEY)

    def former_rows(self, load_no: int) -> DataFrame:
        """Return the summary rows replaced by load `load_no`, which must be the latest load."""
        partitions = {
            partition
            for partition in self._intervals.commits[-1].partitions
            if partition.startswith(_SERIAL_PARTITION_PREFIX)
        }
        prior_state = self._intervals.stored_rows(wanted=partitions.__contains__).where(
            f"_version < {load_no}"
        )
        stages = join_null_safe(
            prior_state, self.replaced(load_no), PRODUCT_KEY, "left_semi"
        )
        is_latest = f"_version = max(_version) OVER (PARTITION BY {', '.join(PRODUCT_KEY)}) AS is_latest"
        return combine_stages(stages.selectExpr("*", is_latest).where("is_latest"))

    def _first_state(self, intervals: DataFrame, readings: DataFrame) -> DataFrame:
        return self._watch_products(
            aggregate_readings(intervals, readings).selectExpr("*", "true AS revised")
        )

    def _next_state(self, candidates: DataFrame, readings: DataFrame) -> DataFrame:
        # Match new readings against the whole interval, and stored readings only against its newly covered ranges.
        was_aggregated = "former_start <= former_end"
        pending_ranges = candidates.selectExpr(
            *INTERVAL_KEY,
            f"""stack(3,
                true, process_start, process_end,
                false, process_start, IF({was_aggregated}, {add_millis("former_start", -1)}, process_end),
                false, IF({was_aggregated}, {add_millis("former_end", 1)}, NULL), process_end
            ) AS (is_new, range_start, range_end)""",
        ).where("range_start <= range_end")
        backfill_ranges = pending_ranges.where("NOT is_new")
        prior_readings = self._readings.during(
            backfill_ranges, "range_start", "range_end", self._intervals.version
        )
        points = select_reading_points(readings, "true AS is_new").union(
            select_reading_points(prior_readings, "false AS is_new")
        )
        range_join = RangeJoin(
            (*READINGS_IN_INTERVAL.keys, "is_new"),
            "range_start",
            "range_end",
            at="sensor_time",
        )
        deltas = range_join.partial_totals(
            pending_ranges, points, READING_TOTALS
        ).selectExpr("*", "true AS revised")
        passthrough_cols = (
            "process_start",
            "process_end",
            "has_reason_flag",
            "was_complete",
            "revised",
        )
        passthrough_exprs = {name: f"max({name})" for name in passthrough_cols}
        stages = union_all([candidates, deltas]).groupBy(*INTERVAL_KEY)
        stages = stages.agg(
            *named(**passthrough_exprs), *merge_partial_aggregates(READING_TOTALS)
        )
        return self._watch_products(stages)

    @staticmethod
    def _watch_products(stages: DataFrame) -> DataFrame:
        """Return both stages of each updated product, with a shared watch range so they always trigger together."""
        product_window = f"OVER (PARTITION BY {', '.join(PRODUCT_KEY)})"
        return stages.selectExpr(
            "*",
            f"min(process_start) {product_window} AS watch_start",
            f"max(process_end) {product_window} AS watch_end",
            f"max(revised) {product_window} AS changed",
        ).where("changed")

    def _result(self, state: DataFrame, load_no: int, readings: DataFrame) -> DataFrame:
        return (
            combine_stages(state, revised="max(revised)")
            .where("revised")
            .drop("revised")
        )


class DetailTracker(Tracker):
    """Maintains the detail table. New readings only append rows; an interval is rebuilt only if its bounds change."""

    _state_columns = "moved boolean"

    def replaced(self, load_no: int) -> DataFrame:
        return (
            self._concerned_by(load_no)
            .where("moved AND was_complete")
            .select(*INTERVAL_KEY)
        )

    def _first_state(self, intervals: DataFrame, readings: DataFrame) -> DataFrame:
        return self._watch_intervals(intervals, moved="true")

    def _next_state(self, candidates: DataFrame, readings: DataFrame) -> DataFrame:
        return self._watch_intervals(
            candidates,
            "NOT (process_start <=> former_start AND process_end <=> former_end)",
        )

    @staticmethod
    def _watch_intervals(intervals: DataFrame, moved: str) -> DataFrame:
        watch_range = "process_start AS watch_start", "process_end AS watch_end"
        return intervals.selectExpr(
            "*", *watch_range, f"{moved} AS moved", "moved AS changed"
        )

    def _result(self, state: DataFrame, load_no: int, readings: DataFrame) -> DataFrame:
        new_rows = attribute_readings(state, readings)
        if load_no == 1:
            return new_rows
        changed_intervals = state.where("moved")
        prior_readings = self._readings.during(
            changed_intervals, "process_start", "process_end", up_to_load=load_no - 1
        )
        return new_rows.union(attribute_readings(changed_intervals, prior_readings))
