"""Distributed connected components for graphs too large for a single machine."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, min_by, xxhash64

from stagetrace.llm.joins import lookup_join, salted_join
from stagetrace.operators.frames import BROADCAST_LIMIT_BYTES, estimate_size_bytes
from stagetrace.storage.scratch import checkpoint_to_parquet


def connected_components(
    edges: DataFrame, broadcast_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Map each `node` in `edges` (integer endpoints `a` and `b`) to its component's `leader`.

    Uses randomised contraction: each iteration maps every node to the first of itself and its neighbours in a new
    pseudo-random order, then relabels the edges. This shrinks the graph by a constant factor, even for a chain, so
    the iteration count is logarithmic. High-degree nodes cause no skew: their neighbours are pre-aggregated, and the
    mapping is broadcast if its estimated size fits or joined with a salt otherwise. Each iteration is checkpointed
    to shared storage, so losing an executor does not recompute earlier ones.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, option)"
        )
        leader = min_by("option", xxhash64(lit(len(mappings)), "option"))
        mapping = checkpoint_to_parquet(
            candidates.groupBy("node").agg(leader.alias("leader")), "moves"
        )
        edges = _deduplicate_edges(_relabel_edges(edges, mapping, broadcast_bytes))
        mappings.append(mapping)
    if not mappings:
        return edges.toDF("node", "leader")
    return reduce(
        partial(_compose_mappings, broadcast_bytes=broadcast_bytes), reversed(mappings)
    )


def _relabel_edges(
    edges: DataFrame, mapping: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Replace both endpoints of each edge with their leaders from `mapping`."""
    is_small = estimate_size_bytes(mapping) <= broadcast_bytes
    for key, salt_col in (("a", "b"), ("b", "a")):
        leaders = mapping.toDF(key, f"new_{key}")
        edges = (
            edges.join(broadcast(leaders), key)
            if is_small
            else salted_join(edges, leaders, key, salt_col)
        )
    return edges.selectExpr("new_a AS a", "new_b AS b")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "links",
    )


def _compose_mappings(
    later: DataFrame, earlier: DataFrame, broadcast_bytes: int
) -> DataFrame:
    joined = lookup_join(
        earlier, later.toDF("leader", "final"), "leader", "node", broadcast_bytes
    )
    return joined.selectExpr("node", "coalesce(final, leader) AS leader")
