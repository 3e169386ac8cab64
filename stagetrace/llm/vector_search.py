"""Exact top-k inner product search over integer vectors, using vector-approximation files (VA-files).

Vectors are hash-partitioned into blocks of bounded size, each indexed by a VA-file: every dimension is quantized
into cells at its quantiles, and a vector is approximated by its cell indices. Scanning the cells gives a lower
and an upper bound on each score. Candidates are then scored exactly in descending order of upper bound, until no
remaining one can enter the top k. With the negated score as the distance, this is ascending order of lower bound.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from stagetrace.llm.workers import prepare_workers
from stagetrace.session import parallelism
from stagetrace.storage.scratch import checkpoint_to_parquet

CELL_BITS = 5
BLOCK_COMPONENTS = 1 << 19

_BOUNDS_PER_BATCH = 1 << 20
_ROUNDING_MARGIN = 1e-9
_NO_SCORE = -(2**63) + 1


@dataclass(frozen=True)
class ApproximationFile:
    """The VA-file index of one block of vectors, sorted by id.

    Cell c of dimension d spans `marks[c, d]` to `marks[c + 1, d]`. `copy_no` counts the identical vectors before
    each row, which lets a search skip duplicates that would always lose the tie-break.
    """

    ids: np.ndarray
    copy_no: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, cell_bits: int = CELL_BITS
    ) -> Self:
        quantiles = np.sort(vectors, axis=0)[
            np.linspace(0, len(ids) - 1, 2**cell_bits + 1).round().astype(int)
        ]
        cells = [
            np.searchsorted(edges, values)
            for edges, values in zip(quantiles[1:-1].T, vectors.T)
        ]
        group_ids = np.unique(_as_records(vectors), return_inverse=True)[1]
        order = np.argsort(group_ids, kind="stable")
        duplicate_rank = np.empty(len(ids), np.int64)
        duplicate_rank[order] = np.arange(len(ids)) - np.searchsorted(
            group_ids[order], group_ids[order]
        )
        return cls(ids, duplicate_rank, quantiles, np.stack(cells, axis=1), vectors)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top k matches in this block for each query."""
        num_dims = self.cells.shape[1]
        queries = np.pad(
            queries[:, :num_dims], [(0, 0), (0, max(0, num_dims - queries.shape[1]))]
        )
        rows = np.flatnonzero(self.copy_no <= k)
        low, high = (
            np.take_along_axis(self.marks, self.cells[rows] + offset, axis=0)
            for offset in (0, 1)
        )
        centre = (high + low) / 2
        radius = (high - low) / 2 + _ROUNDING_MARGIN * (np.abs(high) + np.abs(low))

        batch_size = max(1, _BOUNDS_PER_BATCH // len(rows))
        for start in range(0, len(queries), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch_queries = queries[start : start + batch_size]
            approx_scores = batch_queries.astype(float) @ centre.T
            max_errors = np.abs(batch_queries).astype(float) @ radius.T
            if skip_own:
                approx_scores[batch_ids[:, None] == self.ids[rows]] = -np.inf
            kth = max(0, len(rows) - k)
            thresholds = np.maximum(
                np.partition(approx_scores - max_errors, kth, axis=1)[:, kth],
                float(_NO_SCORE),
            )
            upper_bounds = approx_scores + max_errors
            query_idx, candidate_idx = np.nonzero(upper_bounds >= thresholds[:, None])
            top_scores, top_rows = self._refine(
                batch_queries,
                query_idx,
                rows[candidate_idx],
                upper_bounds[query_idx, candidate_idx],
                k,
            )
            has_score = top_scores != _NO_SCORE
            columns = [
                np.repeat(batch_ids, has_score.sum(axis=1)),
                self.ids[top_rows[has_score]],
                top_scores[has_score],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _refine(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        candidate_rows: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score each query's candidates k at a time, highest bound first, until the k-th score exceeds the next bound."""
        order = np.lexsort((-upper_bounds, query_idx))
        candidate_rows = candidate_rows[order]
        upper_bounds = upper_bounds[order]
        offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1))
        cursors, ends = offsets[:-1].copy(), offsets[1:]
        top_scores = np.full((len(queries), k), _NO_SCORE)
        top_rows = np.zeros((len(queries), k), np.int64)
        active = np.flatnonzero(cursors < ends)
        while len(active):
            positions = cursors[active, None] + np.arange(k)
            rows = candidate_rows.take(positions, mode="clip")
            scores = np.einsum("qd,qkd->qk", queries[active], self.vectors[rows])
            scores[positions >= ends[active, None]] = _NO_SCORE
            scores = np.hstack([top_scores[active], scores])
            rows = np.hstack([top_rows[active], rows])
            top_idx = np.lexsort((rows, -scores))[:, :k]
            top_scores[active], top_rows[active] = np.take_along_axis(
                scores, top_idx, 1
            ), np.take_along_axis(rows, top_idx, 1)
            cursors[active] += k
            active = active[cursors[active] < ends[active]]
            active = active[upper_bounds[cursors[active]] >= top_scores[active, -1]]
        return top_scores, top_rows


def to_fixed_point(embedding: Column, scale: int) -> Column:
    """Convert each component x to floor(scale * x). Null and non-finite components become null."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < math.inf, floor(x)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    cell_bits: int = CELL_BITS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` `vectors` with the highest inner product for each of `queries`.

    Both inputs have `vec_id` and an integer `vector`. Returns `query_id`, a 1-based `rank`, `vec_id` and `score`.
    Ties go to the smaller id. `skip_own` excludes matches with the query's own id. A shuffle join pairs every query
    block with every vector block, so neither side has to fit in memory. `cell_bits` and `block_components` only
    affect performance.

    Rows with a null id, vector or component are dropped. Shorter or empty vectors are zero-padded. Identical rows
    are deduplicated; different vectors with the same id are separate candidates, and as queries they share one
    ranking. Other columns are ignored. If either input is empty, so is the result. A vector large enough that a
    score might overflow 64 bits raises an error.
    """
    if k < 1 or cell_bits < 1:
        raise ValueError("k and the bits per cell must be at least 1.")
    prepare_workers(vectors.sparkSession)
    index_cols = [field.name for field in fields(ApproximationFile)]

    def build_block_index(block: pa.Table) -> pa.Table:
        va_file = ApproximationFile.build(*_distinct_rows(block), cell_bits)
        return pa.table(
            {"block": block["block"][:1]}
            | {name: [_serialize_array(getattr(va_file, name))] for name in index_cols}
        )

    def serialize_query_block(block: pa.Table) -> pa.Table:
        ids, matrix = _distinct_rows(block)
        return pa.table(
            {
                "query_block": block["block"][:1],
                "query_ids": [_serialize_array(ids)],
                "queries": [_serialize_array(matrix)],
            }
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                query_ids, query_vectors, *index_arrays = (
                    _deserialize_array(value.as_buffer()) for value in row
                )
                yield from ApproximationFile(*index_arrays).search(
                    query_ids, query_vectors, k, skip_own
                )

    vectors, vector_block_ids = _assign_blocks(vectors, block_components)
    queries, query_block_ids = _assign_blocks(queries, block_components)
    index = vectors.groupBy("block").applyInArrow(
        build_block_index, f"block int, {' binary, '.join(index_cols)} binary"
    )
    query_blocks = queries.groupBy("block").applyInArrow(
        serialize_query_block, "query_block int, query_ids binary, queries binary"
    )
    join_keys = ["block", "query_block"]
    num_partitions = parallelism(vectors.sparkSession)
    index = index.withColumn("query_block", explode(query_block_ids)).repartition(
        num_partitions, *join_keys
    )
    query_blocks = query_blocks.withColumn(
        "block", explode(vector_block_ids)
    ).repartition(num_partitions, *join_keys)
    block_pairs = index.join(query_blocks.hint("merge"), join_keys).select(
        "query_ids", "queries", *index_cols
    )
    candidates = block_pairs.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _assign_blocks(df: DataFrame, block_components: int) -> tuple[DataFrame, Column]:
    """Return the valid rows with a hash-assigned `block`, and an array column of all block ids."""
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    df = checkpoint_to_parquet(df, "vectors").where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    num_components = df.selectExpr("count(*) * greatest(max(size(vector)), 1)").first()[
        0
    ]
    num_blocks = max(1, math.ceil(num_components / block_components))
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    return df.withColumn("block", block_id), sequence(lit(0), lit(num_blocks - 1))


def _distinct_rows(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a block and return its sorted ids and its vectors as a zero-padded matrix."""
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    if np.square(matrix, dtype=float).sum(axis=1).max() >= 2.0**63 * (
        1 - _ROUNDING_MARGIN
    ):
        raise OverflowError(
            "The inner products of these vectors may not fit 64 bits. Use a smaller scale."
        )
    ids = block["vec_id"].to_numpy()
    unique_idx = np.unique(
        _as_records(np.column_stack([ids, matrix])), return_index=True
    )[1]
    unique_idx = unique_idx[np.argsort(ids[unique_idx], kind="stable")]
    return ids[unique_idx], matrix[unique_idx]


def _as_records(matrix: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )


def _serialize_array(values: np.ndarray) -> bytes:
    """Serialize an integer array as an Arrow tensor, downcast to the smallest signed dtype that fits."""
    downcast = values.astype(
        np.min_scalar_type(min(int(values.min()), -1 - int(values.max()))), order="C"
    )
    sink = pa.BufferOutputStream()
    pa.ipc.write_tensor(pa.Tensor.from_numpy(downcast), sink)
    return sink.getvalue().to_pybytes()


def _deserialize_array(buffer: pa.Buffer) -> np.ndarray:
    return pa.ipc.read_tensor(pa.BufferReader(buffer)).to_numpy().astype(np.int64)
