"""Utilities for running this package's Python code on Spark executors."""

import io
import weakref
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagetrace.llm.columns import with_struct_fields
from stagetrace.operators.frames import spread
from stagetrace.storage.files import Files
from stagetrace.storage.scratch import work_folder

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


class TextModel(Protocol):
    """A model of bounded size that processes each text independently."""

    def describe(self, texts: Sequence[str]) -> Mapping[str, Sequence]:
        """Return a mapping from each output column to its values, one per text."""


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to all current and future executors and limit the Arrow batch size.

    Full-text rows fill Spark's default 64 MB batch, and both the JVM and Python hold several off-heap
    copies of it. An explicitly configured batch size is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    files = Files(spark)
    zip_path = files.absolute(f"{work_folder(spark, package_dir.name)}.zip")
    files.create(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _prepared_contexts.add(spark.sparkContext)


def apply_text_model(
    docs: DataFrame, model: TextModel, output_ddl: str, batch_bytes: int
) -> DataFrame:
    """Apply `model` to the `text` column and add the columns in `output_ddl`. Null text is treated as empty.

    Only `text` is sent to the Python workers. The model receives whole texts in batches of about `batch_bytes`.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def describe(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(broadcast_model.value.describe(batch), arrow_schema)
            for batch in _iter_batches(texts, batch_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    return with_struct_fields(
        spread(docs),
        describe.asNondeterministic()(col("text").cast("binary")),
        schema.names,
    )


def _iter_batches(texts: pa.Array, batch_bytes: int) -> Iterator[list[str]]:
    batch, size_bytes = [], 0
    for value in texts:
        content = value.as_py() or b""
        if batch and size_bytes + len(content) > batch_bytes:
            yield batch
            batch, size_bytes = [], 0
        batch.append(content.decode(errors="replace"))
        size_bytes += len(content)
    yield batch
