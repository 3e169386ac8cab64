import json
import time
from datetime import datetime
from pathlib import Path

import pytest

from stagetrace.sources.transports import ParquetLog
from stagetrace.streaming import following
from stagetrace.streaming.following import TopicFollower
from tests.awkward_plant import write_table
from tests.compare import assert_same_rows

# The payloads are synthetic and intentionally invalid.
PAYLOADS = ["old", "old", None, "", "{", "{"]
MESSAGES = [
    ("t", 0, offset, datetime(2025, 1, 1), payload)
    for offset, payload in enumerate(PAYLOADS)
]


def write_message_file(base_dir: Path, name: str, messages: list[tuple]) -> None:
    """Atomically add a file to the log containing the messages and a copy of each under another topic."""
    write_table(
        base_dir / name,
        "topic_messages",
        [*messages, *(("T", *rest) for _, *rest in messages)],
    )
    (base_dir / "log").mkdir(exist_ok=True)
    (base_dir / "log" / name).hardlink_to(base_dir / name)


@pytest.fixture
def follow(spark, tmp_path):
    write_message_file(tmp_path, "old", MESSAGES[:2])
    stream = ParquetLog(spark, str(tmp_path / "log")).subscribe()
    yield lambda **options: TopicFollower(
        stream, "t", str(tmp_path / "follower"), **options
    )
    for query in spark.streams.active:
        query.stop()


@pytest.mark.parametrize(("from_beginning", "first"), [(False, 2), (True, 0)])
def test_prints_new_messages_as_they_arrive(
    follow, tmp_path, capsys, monkeypatch, from_beginning, first
):
    monkeypatch.setattr(following, "IDLE_SECONDS", 0)
    follower = follow(from_beginning=from_beginning)
    for start in (2, 4):
        write_message_file(tmp_path, f"new-{start}", MESSAGES[start : start + 2])
        for _ in range(2):
            follower.job.query.processAllAvailable()
        assert_same_rows(follower.job.read(), MESSAGES[first : start + 2])
    assert [
        json.loads(line)["payload"] for line in capsys.readouterr().out.splitlines()
    ] == PAYLOADS[first:]
    assert follower.job.query.isActive and not follower.is_done()


@pytest.mark.parametrize("most", [1, 3])
def test_bounded_follower_finishes_at_message_limit_or_idle_timeout(
    follow, monkeypatch, most
):
    monkeypatch.setattr(following, "IDLE_SECONDS", 1)
    follower = follow(from_beginning=True, most=most)
    while not follower.is_done():
        time.sleep(0.1)
    assert_same_rows(follower.job.read(), MESSAGES[: min(most, 2)])


def test_prints_backlog_to_executor_logs_and_small_batches_to_console(
    follow, tmp_path, capsys
):
    backlog = [
        ("t", 1, offset, datetime(2025, 1, 1), "x" * 1000) for offset in range(5000)
    ]
    write_message_file(tmp_path, "backlog", backlog)
    follower = follow(from_beginning=True)
    follower.job.query.processAllAvailable()
    write_message_file(tmp_path, "new", MESSAGES[2:])
    for _ in range(2):
        follower.job.query.processAllAvailable()
    captured = capsys.readouterr()
    assert [
        json.loads(line)["payload"] for line in captured.out.splitlines()
    ] == PAYLOADS[2:]
    assert "5002 rows were printed to the executors' logs" in captured.err
    assert_same_rows(follower.job.read(), MESSAGES + backlog)
