"""Streaming results must match batch results despite out-of-order input, micro-batching, restarts and replays."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from stagetrace.model import TOPICS
from stagetrace.sources.tables import PlantTables
from stagetrace.sources.transports import ParquetLog
from stagetrace.storage.catalog import read_table
from stagetrace.streaming.attribution import JobRunner
from tests.awkward_plant import build_tables, write_table

TABLES = build_tables()
STREAMED_TABLES = ("topic_messages", *(topic.table for topic in TOPICS))


def test_runner_keeps_one_job_running(spark, empty_dir, tmp_path):
    messages_df = PlantTables(spark, empty_dir, streaming=True).messages()
    runner = JobRunner(spark, str(tmp_path), namespace="switched", every="1 second")
    with pytest.raises(LookupError, match="never been submitted"):
        runner.resume("table", messages_df)
    try:
        first_job = runner.submit("TABLE", messages_df)
        first_job.query.processAllAvailable()
        assert read_table(spark, "switched", "product_summary").isEmpty()
        with pytest.raises(ValueError, match="Choose one of: detail, summary, table"):
            runner.submit("tabel", messages_df)
        with pytest.raises(ValueError, match="submitted to switched.product_summary"):
            JobRunner(spark, str(tmp_path), namespace="other").resume(
                "table", messages_df
            )
        assert first_job.query.isActive

        second_job = runner.submit("Detail", messages_df)
        assert (
            second_job.query.isActive
            and not first_job.query.isActive
            and not runner.is_superseded()
        )
    finally:
        runner.stop()


def test_superseded_job_fails_without_writing(spark, tmp_path):
    (tmp_path / "log").mkdir()
    messages_df = ParquetLog(spark, str(tmp_path / "log")).subscribe()
    old_runner, new_runner = (
        JobRunner(spark, str(tmp_path / "home"), every="1 second") for _ in range(2)
    )
    job = old_runner.submit("detail", messages_df)
    new_runner.submit("summary", messages_df)
    new_runner.stop()
    write_table(
        tmp_path / "messages.parquet", "topic_messages", TABLES["topic_messages"]
    )
    (tmp_path / "log/messages.parquet").hardlink_to(tmp_path / "messages.parquet")
    with pytest.raises(StreamingQueryException, match="must not write any more"):
        job.query.awaitTermination(300)
    assert old_runner.is_superseded() and job.read().isEmpty()
