import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from stagetrace.llm.queries import nearest_embeddings
from stagetrace.llm.vector_search import (
    ApproximationFile,
    to_fixed_point,
    top_inner_products,
)
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.samples import assert_matches_statement, with_extra_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(
    rows: list[tuple], queries: list[tuple], k: int, exclude_self: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id or not exclude_self
        ]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("cell_bits", "block_components", "skip_own"),
    [(1, 200, True), (5, 10**6, True), (8, 999, False)],
)
def test_search_matches_brute_force_with_ties_duplicates_and_outliers(
    spark, cell_bits, block_components, skip_own
):
    rng = np.random.default_rng(cell_bits)
    scales = rng.choice([1, 2, 300, 10**9], size=(600, 1), p=[0.3, 0.3, 0.39, 0.01])
    vectors = [
        *rng.integers(-scales, scales + 1, (600, 6)).tolist(),
        *[[900] * 6] * 300,
        [0] * 6,
        [],
        [5, -7],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    invalid_rows = [(None, [1] * 6), (-1, None), (-2, [1, None])]
    vectors_df = with_extra_columns(
        create_literal_df(spark, [*rows, *rows[:50], *invalid_rows], VECTORS_SCHEMA),
        "block",
        "score",
    )
    queries = [*rows[:-3:15], *rows[-3:], (-3, [1] * 9)]
    queries_df = create_literal_df(
        spark, [*queries, *queries[:5], *invalid_rows], VECTORS_SCHEMA
    )
    neighbors_df = top_inner_products(
        vectors_df, queries_df, 7, skip_own, cell_bits, block_components
    )
    assert_same_rows(neighbors_df, brute_force_knn(rows, queries, 7, skip_own))


def test_search_prunes_most_exact_vector_reads():
    class ReadCountingArray(np.ndarray):
        reads = 0

        def __getitem__(self, indices):
            ReadCountingArray.reads += indices.size
            return np.asarray(self)[indices]

    vectors = np.random.default_rng(0).normal(0, 32, (5000, 64)).astype(np.int64)
    va_file = replace(
        ApproximationFile.build(np.arange(5000), vectors),
        vectors=vectors.view(ReadCountingArray),
    )
    (result,) = va_file.search(np.arange(20), vectors[:20], 5, skip_own=False)
    assert (
        result["score"].to_pylist()
        == np.sort(vectors[:20] @ vectors.T)[:, :-6:-1].ravel().tolist()
    )
    assert ReadCountingArray.reads < 0.05 * 20 * 5000


def test_search_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = create_literal_df(spark, [(1, [2, 1]), (2, [-3, 1])], VECTORS_SCHEMA)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5), [(1, 1, 2, -5), (2, 1, 1, -5)]
    )
    assert (
        top_inner_products(
            vectors_df.where("vec_id = 1"), vectors_df.where("vec_id = 1"), 5
        ).collect()
        == []
    )
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []


def test_search_raises_on_potential_score_overflow(spark):
    vectors_df = create_literal_df(spark, [(1, [2**32]), (2, [1])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="may not fit 64 bits"):
        top_inner_products(vectors_df, vectors_df.where("vec_id = 2"), 1).collect()


def test_fixed_point_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_literal_df(
        spark,
        [([0.999, -0.001, 0.5, math.nan, -math.inf, None],)],
        "embedding array<float>",
    )
    assert df.select(to_fixed_point(col("embedding"), 256)).first()[0] == [
        255,
        -1,
        128,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_match_reference_sql_on_corpus(spark, corpus_dir):
    assert_matches_statement(
        nearest_embeddings(spark, corpus_dir), "nearest_embeddings", corpus_dir
    )
