"""Streaming jobs that attribute readings to products, and a runner that starts them by name.

Structured Streaming cannot join a stream to a continuously updated aggregate, and a watermarked join
would drop late rows. Instead, each micro-batch is passed to a tracker as one load, and the changed
rows are upserted into the job's table.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stagetrace.functions import named
from stagetrace.operators.frames import spread, union_all
from stagetrace.plans.dashboard import overview
from stagetrace.plans.incremental import (
    DETAIL_TABLE,
    SUMMARY_TABLE,
    DetailTracker,
    SummaryTracker,
)
from stagetrace.plans.stored import NAMESPACE, SUMMARY_NAME, unique_namespace
from stagetrace.reports import report
from stagetrace.sources.messages import (
    Load,
    decode_messages,
    fail_on_rejected,
    rejected_messages,
    drop_valid_payloads,
)
from stagetrace.sources.tables import MESSAGE_SCHEMA, PlantTables
from stagetrace.storage.catalog import Catalog, Table, Warehouse
from stagetrace.storage.files import Files
from stagetrace.storage.iceberg import RestCatalog
from stagetrace.storage.scratch import staged, work_folder
from stagetrace.storage.versioned import TableSpec, VersionedTable
from stagetrace.streaming.progress import SourceProgress, record_times
from stagetrace.streaming.runtime import (
    COMMIT_INTERVAL,
    CONSOLE_BYTES,
    UNTIL_DRAINED,
    Job,
    for_each_batch,
    print_rows,
)

log = logging.getLogger(__name__)

JOB_NAMES = ("detail", "summary", "table")

_COUNTS_KEY = ("equipment_id", "has_disturbance")
_COUNTS_TABLE = TableSpec(
    "equipment_id string, has_disturbance boolean, products bigint, finished_products bigint"
)
_QUARANTINE_TABLE = TableSpec(f"{MESSAGE_SCHEMA}, source_file string, problem string")


def default_catalog(spark: SparkSession, base_dir: str) -> Catalog:
    """Return the session's REST catalog if one is configured, otherwise a Parquet warehouse under `base_dir`."""
    return RestCatalog.from_session(spark) or Warehouse(spark, f"{base_dir}/warehouse")


def quarantine_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the table of messages rejected by the job in `folder`. Use `source_file` to trace those with no offset."""
    return VersionedTable(spark, f"{folder}/quarantine", _QUARANTINE_TABLE)


def for_each_load(
    stream: DataFrame,
    handler: Callable[[int, Load], None],
    folder: str,
    every: str | None,
    strict: bool = False,
) -> StreamingQuery:
    """Call `handler` with the load number and `Load` for each micro-batch of messages or typed records.

    Invalid messages are quarantined. If `strict`, they instead fail the job before the batch has any effect.
    Each source's event-time progress is recorded and logged after every batch.
    """
    spark = stream.sparkSession
    quarantine = quarantine_table(spark, folder)
    progress = SourceProgress(spark, folder)

    def process_records(load_no: int, records: DataFrame) -> None:
        with staged(spark, records) as staged_records:
            handler(load_no, Load.of(staged_records))
            progress.advance(load_no, record_times(staged_records))

    def process_messages(load_no: int, messages: DataFrame) -> None:
        with staged(
            spark, drop_valid_payloads(decode_messages(spread(messages)))
        ) as records:
            rejected_df = rejected_messages(records)
            if strict:
                fail_on_rejected(rejected_df)
            else:
                quarantine.commit(load_no, rejected_df)
            handler(load_no, Load.of(records))
            progress.advance(load_no, record_times(records))

    if "payload" not in stream.columns:
        return for_each_batch(stream, process_records, folder, every)
    if "source_file" not in stream.columns:
        stream = stream.selectExpr("*", "string(NULL) AS source_file")
    return for_each_batch(stream, process_messages, folder, every)


@dataclass
class JobRunner:
    """Runs one job at a time and stores each submission's checkpoint and state under `home`.

    The `detail` and `summary` jobs write to their own versioned tables and print each batch's inserted or updated
    rows, up to `printed_rows` if set. Batches larger than `console_bytes` are printed on the executors; if it is
    None, all batches are printed on the driver. The `table` job writes the summary to `catalog`, falling back
    to `default_catalog`.
    """

    spark: SparkSession
    home: str
    catalog: Catalog | None = None
    namespace: str = NAMESPACE
    table_name: str = SUMMARY_NAME
    every: str | None = COMMIT_INTERVAL
    strict: bool = False
    printed_rows: int | None = None
    console_bytes: int | None = CONSOLE_BYTES
    job: Job | None = field(default=None, init=False)
    folder: str | None = field(default=None, init=False)
    _runs_at_start: int = field(default=0, init=False)

    def submit(self, name: str, stream: DataFrame) -> Job:
        """Stop the running job and start `name` from the earliest message, with a new, empty table."""
        name = _validate_job_name(name)
        self.stop()
        runs = self._runs()
        run_no = int(runs[-1].partition("-")[0]) + 1 if runs else 1
        folder = f"{self.home}/runs/{run_no:06d}-{name}"
        Files(self.spark).create_json(
            f"{folder}/submitted.json", {"table": self._full_table_name}
        )
        return self._start(name, stream, folder)

    def resume(self, name: str, stream: DataFrame) -> Job:
        """Resume the latest submission of `name` from its checkpoint after a stop or crash."""
        name = _validate_job_name(name)
        runs = [run for run in self._runs() if run.partition("-")[2] == name]
        if not runs:
            raise LookupError(
                f"The job {name} has never been submitted in {self.home}, so it cannot be resumed."
            )
        folder = f"{self.home}/runs/{runs[-1]}"
        original_table = Files(self.spark).read_json(f"{folder}/submitted.json")[
            "table"
        ]
        if name == "table" and original_table != self._full_table_name:
            raise ValueError(
                f"The job was submitted to {original_table} and cannot go on in {self._full_table_name}."
            )
        self.stop()
        return self._start(name, stream, folder)

    def stop(self) -> None:
        if self.job is not None:
            self.job.query.stop()
            self.job = None

    def progress(self) -> DataFrame:
        """Return the event-time progress of each source for the most recently started job."""
        return SourceProgress(self.spark, self.folder).read()

    def is_superseded(self) -> bool:
        """Return whether another runner, in any process, has submitted a job under `home` since this job started."""
        return len(self._runs()) > self._runs_at_start

    @property
    def _full_table_name(self) -> str:
        return f"{self.namespace}.{self.table_name}"

    def _runs(self) -> list[str]:
        return Files(self.spark).names(f"{self.home}/runs")

    def _start(self, name: str, stream: DataFrame, folder: str) -> Job:
        tracker = (DetailTracker if name == "detail" else SummaryTracker)(
            self.spark, f"{folder}/state"
        )
        table = self._table(name, folder)

        def process_load(load_no: int, load: Load) -> None:
            if table.version < load_no:
                upserts = tracker.apply(load_no, load)
                if self.is_superseded():
                    raise RuntimeError(
                        "Another job was submitted meanwhile, so this one must not write any more."
                    )
                table.commit(load_no, upserts, tracker.replaced(load_no))
                log.info("The job %s committed batch %d.", name, load_no)
            if name != "table":
                changes = table.written_by(load_no)
                print(f"{name}, batch {load_no}: {changes.count()} new or revised rows")
                rows_to_print = (
                    changes
                    if self.printed_rows is None
                    else changes.limit(self.printed_rows)
                )
                print_rows(rows_to_print, self.console_bytes)

        self.folder, self._runs_at_start = folder, len(self._runs())
        self.job = Job(
            for_each_load(stream, process_load, folder, self.every, self.strict),
            table.read,
            tracker.tables,
        )
        return self.job

    def _table(self, name: str, folder: str) -> Table:
        if name != "table":
            return VersionedTable(
                self.spark,
                f"{folder}/output",
                DETAIL_TABLE if name == "detail" else SUMMARY_TABLE,
            )
        catalog = self.catalog or default_catalog(self.spark, self.home)
        if "checkpoint" in Files(self.spark).names(folder):
            return catalog.open_table(self.namespace, self.table_name)
        return catalog.create_table(self.namespace, self.table_name, SUMMARY_TABLE)


def _validate_job_name(name: str) -> str:
    if name.lower() not in JOB_NAMES:
        raise ValueError(
            f"There is no job {name!r}. Choose one of: {', '.join(JOB_NAMES)}."
        )
    return name.lower()


def start_dashboard_counts(
    stream: DataFrame, folder: str, every: str | None = COMMIT_INTERVAL
) -> Job:
    """Incrementally maintain product counts per machine and disturbance flag.

    An updated product is retracted from its previous group and added to its new one, avoiding a full recount.
    Each commit is a complete snapshot of the counts, so only the latest one is read.
    """
    spark = stream.sparkSession
    tracker = SummaryTracker(spark, f"{folder}/state")
    counts = VersionedTable(spark, f"{folder}/output", _COUNTS_TABLE)

    def compute_deltas(products: DataFrame, sign: int) -> DataFrame:
        return products.selectExpr(
            *_COUNTS_KEY,
            f"{sign}L AS products",
            f"IF(process_2_start IS NULL, 0, {sign}L) AS finished_products",
        )

    def read_latest_counts() -> DataFrame:
        return counts.written_by(counts.version)

    def update_counts(load_no: int, load: Load) -> None:
        if load_no <= counts.version:
            return
        count_dfs = [compute_deltas(tracker.apply(load_no, load), 1)]
        if counts.version:
            count_dfs += [
                compute_deltas(tracker.former_rows(load_no), -1),
                read_latest_counts(),
            ]
        sum_exprs = named(
            products="sum(products)", finished_products="sum(finished_products)"
        )
        counts.commit(
            load_no,
            union_all(count_dfs)
            .groupBy(*_COUNTS_KEY)
            .agg(*sum_exprs)
            .where("products > 0"),
        )

    return Job(
        for_each_load(stream, update_counts, folder, every),
        read_latest_counts,
        tracker.tables,
    )


def _run_to_completion(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    runner = JobRunner(
        spark,
        work_folder(spark, "jobs"),
        namespace=unique_namespace(),
        every=UNTIL_DRAINED,
    )
    return runner.submit(
        name, PlantTables(spark, data_dir, streaming=True).messages()
    ).result()


@report
def detail_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detail job on all available messages and return its final rows."""
    return _run_to_completion(spark, data_dir, "detail")


@report
def summary_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary job on all available messages and return the latest row for each product."""
    return _run_to_completion(spark, data_dir, "summary")


@report
def summary_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available messages into the summary table and return its contents."""
    return _run_to_completion(spark, data_dir, "table")


@report
def overview_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics into the summary table and refresh the overview dashboard from it."""
    return overview(summary_table_job(spark, data_dir))


@report
def job_resubmit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the table job on the typed tables, resubmit it on the topics, and return the rebuilt table."""
    streams = PlantTables(spark, data_dir, streaming=True)
    runner = JobRunner(
        spark,
        work_folder(spark, "jobs"),
        namespace=unique_namespace(),
        every=UNTIL_DRAINED,
    )
    runner.submit("table", streams.records()).query.awaitTermination()
    return runner.submit("table", streams.messages()).result()


@report
def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records from the typed tables and return the counts per machine and disturbance flag."""
    records = PlantTables(spark, data_dir, streaming=True).records()
    return start_dashboard_counts(
        records, work_folder(spark, "counts"), UNTIL_DRAINED
    ).result()
