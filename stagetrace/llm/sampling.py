"""Fitting a classifier on a bounded sample of labelled texts."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from stagetrace.llm.workers import prepare_workers
from stagetrace.storage.scratch import checkpoint

Model = TypeVar("Model")

MAX_LABELS = 256

_MIN_TEXTS_IN_BUDGET = 64


@dataclass(frozen=True)
class Sample:
    """Distinct texts with their labels, and how often each label occurs in the whole input."""

    texts: list[str]
    labels: list[Any]
    population: dict[Any, int]


def fit_on_sample(
    fit: Callable[[Sample], Model],
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
) -> Model:
    """Run `fit` on at most `max_documents` whole texts of `docs` and `max_bytes` in all, drawn from each label in turn.

    It runs in a task, from which only the model comes back.

    `labels` has `doc_id` and `label`. The draw is by a hash of the id, so it is repeatable, and it is made on the
    ids alone, so only drawn texts are shuffled. Null ids, labels and texts are left out, and so is a text that
    would take more than a 64th of the bytes.
    """
    labelled = labels.dropna()
    sizes = checkpoint(labelled.groupBy("label").count().limit(MAX_LABELS + 1))
    population = dict(sizes.collect())
    if len(population) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels.")

    turn = ((xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")).alias("turn")
    drawn = labelled.join(broadcast(sizes), "label").select(turn, "doc_id", "label")
    drawn = (
        drawn.where(col("turn") <= max_documents)
        .distinct()
        .orderBy(*drawn.columns)
        .limit(max_documents)
    )
    size = octet_length("text")
    texts = docs.select("doc_id", "text").join(broadcast(checkpoint(drawn)), "doc_id")
    texts = texts.where(size <= max_bytes // _MIN_TEXTS_IN_BUDGET)
    so_far = Window.orderBy(*drawn.columns, "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = texts.withColumn("bytes", F.sum(size).over(so_far)).where(
        col("bytes") <= max_bytes
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["text"], batch["label"].to_pylist())
        )
        distinct = dict.fromkeys(
            (text.as_py().decode(errors="replace"), label) for text, label in pairs
        )
        model = fit(
            Sample(
                [text for text, _ in distinct],
                [label for _, label in distinct],
                population,
            )
        )
        pa.default_memory_pool().release_unused()
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    prepare_workers(docs.sparkSession)
    sample = within.selectExpr("binary(text) AS text", "label").coalesce(1)
    fitted = sample.mapInArrow(run, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else fit(Sample([], [], population))
