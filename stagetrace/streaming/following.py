"""Tail a topic and print its messages to the console."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stagetrace.sources.tables import MESSAGE_SCHEMA
from stagetrace.storage.versioned import TableSpec, VersionedTable
from stagetrace.streaming.runtime import (
    CONSOLE_BYTES,
    UNTIL_DRAINED,
    Job,
    for_each_batch,
    print_rows,
)

IDLE_SECONDS = 5

_POLL_INTERVAL = "500 milliseconds"
_ARRIVAL_ORDER = ("arrived_at", "partition_no", "msg_offset")


class TopicFollower:
    """Prints raw messages from `topic` as they arrive, starting from the latest or earliest offset.

    It runs until `job` is stopped. If the message limit `most` is set, `is_done` returns True at that limit or
    after five idle seconds. Printed messages are stored in `folder`, which must be new, and can be read via `job`.
    Batches larger than `console_bytes`, such as a backlog, are printed on the executors; if it is None, all
    batches are printed on the driver.
    """

    def __init__(
        self,
        messages: DataFrame,
        topic: str,
        folder: str,
        from_beginning: bool = False,
        most: int | None = None,
        console_bytes: int | None = CONSOLE_BYTES,
    ) -> None:
        stream = messages.where(col("topic") == topic)
        if not from_beginning:
            # Advance the checkpoint to the latest offset without reading any messages. Works for any source type.
            for_each_batch(
                stream, lambda batch_no, batch: None, folder, UNTIL_DRAINED
            ).awaitTermination()
        self._shown = VersionedTable(
            messages.sparkSession, f"{folder}/shown", TableSpec(MESSAGE_SCHEMA)
        )
        self._left = most
        self._last_message = time.monotonic()
        self._console_bytes = console_bytes
        self.job = Job(
            for_each_batch(stream, self._show, folder, _POLL_INTERVAL), self._shown.read
        )

    def is_done(self) -> bool:
        if self._left and self._is_idle():
            # Wait for pending data so that a slow batch is not mistaken for an idle topic.
            self.job.query.processAllAvailable()
        return self._left is not None and (self._left == 0 or self._is_idle())

    def _is_idle(self) -> bool:
        return time.monotonic() - self._last_message >= IDLE_SECONDS

    def _show(self, batch_no: int, batch: DataFrame) -> None:
        self._shown.commit(
            batch_no,
            (
                batch
                if self._left is None
                else batch.orderBy(*_ARRIVAL_ORDER).limit(self._left)
            ),
        )
        if printed_count := print_rows(
            self._shown.written_by(batch_no).orderBy(*_ARRIVAL_ORDER),
            self._console_bytes,
        ):
            self._last_message = time.monotonic()
            if self._left is not None:
                self._left -= printed_count
