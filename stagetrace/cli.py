"""The command line: `python -m stagetrace <command>`."""

import argparse
import logging
import signal
import sys
import threading
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stagetrace.model import STAGE_1
from stagetrace.operators.frames import create_literal_df
from stagetrace.plans import dashboard, inspection, lakehouse, stored, topics
from stagetrace.plans.history import change_feed, commit_history
from stagetrace.reports import all_reports
from stagetrace.session import build_session, is_local
from stagetrace.sources import object_store
from stagetrace.sources.messages import decode_load
from stagetrace.sources.tables import PlantTables
from stagetrace.sources.transports import (
    JsonLineTopics,
    KafkaTopics,
    ParquetLog,
    Transport,
)
from stagetrace.storage.catalog import Table
from stagetrace.storage.files import new_folder
from stagetrace.storage.scratch import work_folder
from stagetrace.storage.versioned import VersionedTable
from stagetrace.streaming import landing, monitors
from stagetrace.streaming.attribution import (
    JOB_NAMES,
    JobRunner,
    default_catalog,
    start_dashboard_counts,
)
from stagetrace.streaming.following import TopicFollower
from stagetrace.streaming.progress import start_source_progress
from stagetrace.streaming.runtime import (
    COMMIT_INTERVAL,
    CONSOLE_BYTES,
    UNTIL_DRAINED,
    Job,
)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

_POLL_SECONDS = 2
_PREVIEW_ROWS = 25

# Each live view, and how its input comes from the messages.
_MONITORS = {
    "archive": (landing.start_archive, lambda messages: messages),
    "first-copies": (landing.start_resend_filter, lambda messages: messages),
    "counts": (start_dashboard_counts, lambda messages: messages),
    "progress": (start_source_progress, lambda messages: messages),
    "intervals": (
        monitors.start_intervals,
        lambda messages: decode_load(messages).events,
    ),
    "overdue": (
        monitors.start_overdue_stages,
        lambda messages: decode_load(messages).events,
    ),
    "minutes": (
        monitors.start_sensor_minutes,
        lambda messages: decode_load(messages).readings,
    ),
    "board": (
        monitors.start_machine_state,
        lambda messages: decode_load(messages).readings,
    ),
    "runs": (
        monitors.start_machine_runs,
        lambda messages: decode_load(messages).readings,
    ),
    "warnings": (
        monitors.start_stop_warnings,
        lambda messages: decode_load(messages).readings.where(
            col("process") == STAGE_1.process
        ),
    ),
}


def run(spark: SparkSession, options: Options) -> None:
    """Run a continuous job until it is interrupted, or until another is submitted to the same home."""
    printing = options.rows, _console_bytes(spark, options)
    runner = JobRunner(
        spark,
        options.home,
        None,
        options.namespace,
        options.table,
        options.every,
        options.strict,
        *printing,
    )
    job = (runner.resume if options.resume else runner.submit)(
        options.job, _create_transport(spark, options).subscribe()
    )
    _await_job(job, until=runner.is_superseded)
    if options.compact:
        _print_unused_paths(job.compact())


def monitor(spark: SparkSession, options: Options) -> DataFrame:
    """Keep a live view current under the home folder, going on from its checkpoint if it has one."""
    start, prepare = _MONITORS[options.view]
    stream = prepare(_create_transport(spark, options).subscribe())
    job = start(stream, f"{options.home}/monitors/{options.view}", options.every)
    _await_job(job)
    if options.compact:
        _print_unused_paths(job.compact())
    return job.read()


def backfill(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild the stored summary from all messages in one batch."""
    messages = _create_transport(spark, options).scan()
    catalog = default_catalog(spark, options.home)
    quarantine = new_folder(f"{options.home}/quarantine/backfill")
    table = stored.backfill_summary(
        messages, catalog, options.namespace, options.table, quarantine, options.strict
    )
    return table.read()


def read(spark: SparkSession, options: Options) -> DataFrame:
    """Read the stored summary, now or as of an earlier version."""
    if options.version is None:
        return _table(spark, options).read()
    return _get_warehouse_table(spark, options).read(options.version)


def overview(spark: SparkSession, options: Options) -> DataFrame:
    """Refresh the dashboard's overview from the stored summary."""
    return dashboard.overview(_table(spark, options).read())


def history(spark: SparkSession, options: Options) -> DataFrame:
    """List the stored summary's commits."""
    table = _table(spark, options)
    if isinstance(table, VersionedTable):
        return commit_history(table)
    return table.history().join(
        table.snapshots().drop("parent_id"), "snapshot_id", "left"
    )


def changes(spark: SparkSession, options: Options) -> DataFrame:
    """List the products that each commit inserted or revised."""
    return change_feed(_get_warehouse_table(spark, options))


def compact(spark: SparkSession, options: Options) -> None:
    """Compact the stored summary and expire its old versions. Stop its job first."""
    table = _get_warehouse_table(spark, options)
    table.compact()
    _print_unused_paths(table.expire(options.keep))


def inspect(spark: SparkSession, options: Options) -> DataFrame:
    """Report the stored summary's location, file totals and last commit."""
    _get_warehouse_table(spark, options)
    return inspection.inspect_stored_table(spark, options.namespace, options.table)


def snapshots(spark: SparkSession, options: Options) -> DataFrame:
    """List each commit of the stored summary with its operation, records and files."""
    table = _table(spark, options)
    if isinstance(table, VersionedTable):
        return inspection.list_summary_snapshots(
            spark, options.namespace, options.table
        ).orderBy("commit_no")
    return table.snapshots()


def tables(spark: SparkSession, options: Options) -> DataFrame:
    """List the stored tables."""
    return create_literal_df(
        spark,
        default_catalog(spark, options.home).tables(),
        "namespace string, name string",
    )


def sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run Spark SQL over the stored tables of a home folder, the views of a data folder, or both."""
    if options.home:
        default_catalog(spark, options.home).attach()
    if options.data:
        dashboard.register_views(PlantTables(spark, options.data))
    return spark.sql(options.statement)


def watch(spark: SparkSession, options: Options) -> None:
    """Print a topic's messages as they arrive, until interrupted."""
    messages = _create_transport(spark, options).subscribe()
    folder = work_folder(spark, "watch")
    console_bytes = _console_bytes(spark, options)
    follower = TopicFollower(
        messages,
        options.topic,
        folder,
        options.from_beginning,
        options.count,
        console_bytes,
    )
    _await_job(follower.job, until=follower.is_done)


def head(spark: SparkSession, options: Options) -> DataFrame:
    """Show each topic's size and first messages."""
    messages = _create_transport(spark, options).scan()
    chosen = (
        messages.where(col("topic") == options.topic) if options.topic else messages
    )
    return topics.get_earliest_messages(chosen, options.count).orderBy(
        "topic", "row_no"
    )


def publish(spark: SparkSession, options: Options) -> None:
    """Publish a data folder's typed events and readings to the topics."""
    if options.log:
        raise ValueError(
            "Typed rows have no offsets yet. Publish them to --brokers or --json-lines."
        )
    _create_transport(spark, options).publish(
        topics.encode_tables(PlantTables(spark, options.data))
    )


def objects(spark: SparkSession, options: Options) -> DataFrame:
    """List the objects under a warehouse location."""
    return object_store.list_objects(spark, options.location)


def metadata(spark: SparkSession, options: Options) -> DataFrame:
    """Report the current snapshot of every Iceberg metadata file under a warehouse location."""
    return lakehouse.report_snapshots(
        object_store.read_metadata_files(spark, options.location)
    )


def report(spark: SparkSession, options: Options) -> DataFrame:
    """Run a report on a data folder."""
    return all_reports()[options.name](spark, options.data)


def _await_job(job: Job, until: Callable[[], bool] = lambda: False) -> None:
    """Wait for `job` to end. Stop it in good order on an interrupt or termination signal, or once `until` holds."""
    signalled = threading.Event()
    handlers = {
        number: signal.signal(number, lambda *_: signalled.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not job.query.awaitTermination(_POLL_SECONDS):
            if signalled.is_set() or until():
                print("Stopping the job.")
                return
    finally:
        job.query.stop()
        for number, handler in handlers.items():
            signal.signal(number, handler)


def _console_bytes(spark: SparkSession, options: Options) -> int | None:
    """A local session has no other machine to print on, so its standard output gets every row."""
    return None if options.print_here or is_local(spark) else CONSOLE_BYTES


def _print_unused_paths(paths: Sequence[str]) -> None:
    for path in paths:
        print(f"No longer used: {path}")


def _create_transport(spark: SparkSession, options: Options) -> Transport:
    if options.brokers:
        return KafkaTopics(spark, options.brokers, dict(options.kafka_option))
    return (
        JsonLineTopics.under(spark, options.json_lines)
        if options.json_lines
        else ParquetLog(spark, options.log)
    )


def _table(spark: SparkSession, options: Options) -> Table:
    return default_catalog(spark, options.home).open_table(
        options.namespace, options.table
    )


def _get_warehouse_table(spark: SparkSession, options: Options) -> VersionedTable:
    table = _table(spark, options)
    if not isinstance(table, VersionedTable):
        raise ValueError(
            "For a table in the remote catalog, use Iceberg's own statements with the sql command."
        )
    return table


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common, source, table, pace, strict, data = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    common.add_argument("--master", help="Spark master URL")
    common.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    common.add_argument(
        "--rows",
        type=int,
        help=f"rows to print (default: {_PREVIEW_ROWS} of a result, all of a job)",
    )
    common.add_argument(
        "--print-here",
        action="store_true",
        help="print large batches here, not on the executors",
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    places = source.add_mutually_exclusive_group(required=True)
    places.add_argument("--brokers", help="Kafka bootstrap servers")
    places.add_argument(
        "--json-lines",
        metavar="FOLDER",
        help="folder with one folder of JSON lines per topic",
    )
    places.add_argument(
        "--log", metavar="FOLDER", help="folder of Parquet files with whole messages"
    )
    source.add_argument(
        "--kafka-option",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )

    table.add_argument(
        "--home",
        required=True,
        help="shared folder for tables, checkpoints and job state",
    )
    table.add_argument("--namespace", default=stored.NAMESPACE)
    table.add_argument("--table", default=stored.SUMMARY_NAME)

    pace.add_argument(
        "--every",
        default=COMMIT_INTERVAL,
        help="commit interval (default: %(default)s)",
    )
    pace.add_argument(
        "--drain",
        dest="every",
        action="store_const",
        const=UNTIL_DRAINED,
        help="stop when caught up",
    )
    pace.add_argument(
        "--compact",
        action="store_true",
        help="merge the small files of the job's state when it ends",
    )
    strict.add_argument(
        "--strict",
        action="store_true",
        help="fail on an invalid message instead of setting it aside",
    )
    data.add_argument(
        "--data", required=True, help="folder with the plant's Parquet tables"
    )

    parser = argparse.ArgumentParser(
        prog="stagetrace", description="Tie sensor readings to products."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *parents: argparse.ArgumentParser, **settings
    ) -> argparse.ArgumentParser:
        name, text = command.__name__, command.__doc__
        added = commands.add_parser(
            name, parents=[*parents, common], help=text, description=text, **settings
        )
        added.set_defaults(command=command)
        return added

    running = add(run, source, table, pace, strict)
    running.add_argument("job", type=str.lower, choices=JOB_NAMES)
    running.add_argument(
        "--resume",
        action="store_true",
        help="go on with the last submission; do not start over",
    )
    add(monitor, source, table, pace).add_argument("view", choices=_MONITORS)
    add(backfill, source, table, strict)
    add(read, table).add_argument("--version", type=int)
    for command in (overview, history, changes, inspect, snapshots, tables):
        add(command, table)
    add(compact, table).add_argument(
        "--keep", type=int, default=1, help="versions to keep (default: %(default)s)"
    )
    asking = add(sql)
    for argument in ("statement", "--home", "--data"):
        asking.add_argument(argument)
    watching = add(watch, source)
    watching.add_argument("topic")
    watching.add_argument(
        "--from-beginning",
        action="store_true",
        help="also show the messages that are there already",
    )
    watching.add_argument(
        "--count",
        type=int,
        help="stop at this many messages, or after 5 seconds without one",
    )
    heading = add(head, source)
    heading.add_argument("topic", nargs="?")
    heading.add_argument("--count", type=int, default=5)
    add(publish, source, data)
    for command in (objects, metadata):
        add(command).add_argument("location")
    listing = "\n".join(
        f"  {name}: {function.__doc__}" for name, function in all_reports().items()
    )
    reporting = add(
        report,
        data,
        epilog=f"reports:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    reporting.add_argument("name", choices=all_reports(), metavar="NAME")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stagetrace").setLevel(logging.INFO)
    try:
        result = options.command(
            build_session(options.master, dict(options.conf)), options
        )
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(
                _PREVIEW_ROWS if options.rows is None else options.rows, truncate=False
            )
    except (
        LookupError,
        ValueError,
        ConnectionError,
        AnalysisException,
        StreamingQueryException,
    ) as error:
        print(f"stagetrace: {error}", file=sys.stderr)
        return 1
    return 0
