"""Mix data sources to target weights using hierarchical token budgets and native Spark expressions.

Documents are grouped into a tree, by default by domain, language and source. The budget is allocated top-down in
proportion to the weights. A node's shortfall is redistributed to its siblings first, and only what they cannot
cover is redistributed to the parent's siblings. Each leaf then fills its budget by sampling documents in seeded
random order, starting a new epoch with a new order whenever its documents are exhausted.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from stagetrace.llm.joins import lookup_join
from stagetrace.operators.frames import BROADCAST_LIMIT_BYTES
from stagetrace.storage.scratch import checkpoint, checkpoint_to_parquet


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    `weights` maps each hierarchy column, from the root down, to the weights of its nodes relative to their
    siblings. A node is keyed by its value or by the tuple of values on its path; the tuple takes precedence.
    Unlisted nodes, including nulls, use `default_weight`. A zero weight excludes a node and its descendants.

    The budget is `total_tokens` if set, otherwise `corpus_share` times the input token count. Each leaf's budget
    is capped at `max_epochs` times its token count.
    """

    weights: Mapping[str, Mapping[str | tuple[str, ...], float]]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        values = [
            *weights,
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
            self.default_weight,
        ]
        if not self.weights or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "A recipe needs at least one level, and finite numbers that are not negative."
            )


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. Used as the size when token counts are unavailable."""
    return regexp_count("text", lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column | None = None,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Sample `docs` (`doc_id` and the hierarchy columns), returning one row per document and zero-based `epoch`.

    `tokens` is the document size and defaults to `word_count`. It is returned as `n_tokens`, along with
    `leaf_budget`. Each leaf selects the shortest prefix of its epochs that meets its budget, so it overshoots by
    less than one document. If the budget exceeds the total capacity, the full capacity is used. The result depends
    on the seed and the rows, not on row order or partitioning. Text is not shuffled as long as the per-leaf tables
    are small enough to broadcast.

    Documents with no tokens, such as null or empty texts, are never selected, and long documents are never
    truncated. A null hierarchy value forms its own node. Rows in a leaf with the same id, or with null ids, each
    count toward the budget and are selected or skipped together. Other columns pass through, except that the
    three output columns overwrite columns of the same name. Empty input returns an empty result.
    """
    token_count = word_count() if tokens is None else tokens
    sized_docs = docs.select(
        "doc_id",
        array(*(col(level).cast("string") for level in config.weights)).alias("path"),
        greatest(token_count.cast("long"), lit(0)).alias("n_tokens"),
        struct("*").dropFields("epoch", "n_tokens", "leaf_budget").alias("row"),
    )
    sizes = checkpoint_to_parquet(sized_docs.drop("row"), "sizes").where("n_tokens > 0")
    leaves = checkpoint(
        sizes.groupBy("path").agg(
            F.sum("n_tokens").alias("supply"), count("*").alias("documents")
        )
    )
    quotas = leaves.join(allocate_budgets(leaves, config), "path").selectExpr(
        "path",
        "documents",
        "budget AS leaf_budget",
        "budget DIV supply AS full_epochs",
        "budget % supply AS rest",
    )
    quotas = checkpoint(quotas)

    sample_hash = xxhash64(lit(config.seed).cast("long"), "full_epochs", "doc_id")
    candidates = lookup_join(
        sizes, quotas, "path", "doc_id", broadcast_bytes
    ).withColumn("draw", sample_hash)
    sampling_plan = quotas.join(
        _find_sampling_cutoffs(candidates, broadcast_bytes), "path", "left"
    )
    num_epochs = col("full_epochs") + when(
        sample_hash <= col("last_draw"), 1
    ).otherwise(0)
    epochs = when(
        (num_epochs > 0) & (col("n_tokens") > 0),
        sequence(lit(0), num_epochs.cast("int") - 1),
    )
    docs_with_plan = lookup_join(
        sized_docs, sampling_plan, "path", "doc_id", broadcast_bytes
    )
    return docs_with_plan.select(
        "row.*", explode(epochs).alias("epoch"), "n_tokens", "leaf_budget"
    )


def allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate an integer token `budget` to each eligible leaf, given its `path` and available tokens (`supply`).

    Capacities are aggregated bottom-up and budgets are allocated top-down. No node receives more than its
    subtree's capacity, so a shortfall is redistributed at the lowest level that can cover it.
    """
    nodes = leaves.select(
        "path", floor(col("supply") * config.max_epochs).alias("capacity")
    )
    levels = []
    for depth, weights in reversed(list(enumerate(config.weights.values()))):
        weight = _weight(depth, weights, config.default_weight)
        children = nodes.withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth)}
        )
        levels.append(children.where("weight > 0 AND capacity > 0"))
        nodes = (
            levels[-1].groupBy("parent").agg(F.sum("capacity")).toDF("path", "capacity")
        )

    total_tokens = config.total_tokens
    if total_tokens is None:
        total_tokens = round(
            config.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    budgets = _allocate_child_budgets(
        levels.pop().withColumn("shared", lit(total_tokens).cast("long"))
    )
    for children in reversed(levels):
        budgets = _allocate_child_budgets(
            children.join(budgets.toDF("parent", "shared"), "parent")
        )
    return budgets


def _weight(
    depth: int, weights: Mapping[str | tuple[str, ...], float], default: float
) -> Column:
    lookups = []
    for kind, node in ((tuple, col("path")), (str, col("path")[depth])):
        entries = [
            (list(key) if kind is tuple else key, float(weights[key]))
            for key in weights
            if type(key) is kind
        ]
        if entries:
            lookups.append(
                try_element_at(
                    create_map(*(lit(item) for entry in entries for item in entry)),
                    node,
                )
            )
    return coalesce(*lookups, lit(float(default)))


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's `shared` budget among its children by weight, capped at capacity (water-filling).

    Children are ordered by capacity-to-weight ratio. A child is saturated if its share of the remaining budget
    reaches its capacity. Unsaturated children split the remainder, using cumulative rounding to preserve the total.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "path"
    )
    cumulative = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capacity = col("capacity")
    weight = col("weight")

    remaining_budget = col("shared") - F.sum(capacity).over(cumulative) + capacity
    remaining_weight = (
        F.sum(weight).over(unbounded) - F.sum(weight).over(cumulative) + weight
    )
    children = children.withColumn(
        "full", capacity * remaining_weight <= remaining_budget * weight
    )

    remainder = col("shared") - F.sum(when(col("full"), capacity).otherwise(0)).over(
        unbounded
    )
    active_weight = F.sum(when(~col("full"), weight))
    running_budget = F.round(
        remainder * (active_weight.over(cumulative) / active_weight.over(unbounded))
    ).cast("long")
    children = children.withColumn("poured", coalesce(running_budget, lit(0)))
    allocation = least(
        capacity, col("poured") - lag("poured", default=0).over(sibling_window)
    )
    return children.select(
        "path", when(col("full"), capacity).otherwise(allocation).alias("budget")
    )


def _find_sampling_cutoffs(docs: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Find the largest sampling hash (`last_draw`) included in each leaf's partial epoch.

    To avoid sorting all n documents of a leaf, tokens are aggregated into about sqrt(n) hash-range buckets. Only
    the bucket in which the budget is reached is examined at document level.
    """
    bucket = floor((col("draw") / 2.0**64 + 0.5) * ceil(sqrt("documents")))
    docs = docs.where("rest > 0").withColumn("band", bucket)
    cutoffs = _find_budget_cutoff(docs, "band").toDF("path", "last_band", "rest")
    boundary_docs = lookup_join(
        docs.drop("rest"), cutoffs, "path", "doc_id", broadcast_bytes
    ).where("band = last_band")
    return _find_budget_cutoff(boundary_docs, "draw").selectExpr(
        "path", "draw AS last_draw"
    )


def _find_budget_cutoff(docs: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's cumulative token count reaches `rest`.

    The returned `rest` is the budget remaining just before that value.
    """
    totals = docs.groupBy("path", "rest", order_col).agg(
        F.sum("n_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    totals = totals.withColumn("rest", col("rest") - preceding_tokens)
    return totals.where("rest > 0 AND rest <= tokens").select("path", order_col, "rest")
