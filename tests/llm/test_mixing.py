from collections import Counter
from itertools import count
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import col

from stagetrace.llm.mixing import MixtureConfig, allocate_budgets, mix_sources
from stagetrace.llm.queries import training_mixture
from stagetrace.llm.recipes import TRAINING_MIX
from stagetrace.llm.tables import read_table
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.samples import assert_native_plan, with_extra_columns

WEIGHTS = {
    "domain": {"web": 1, "code": 1, "spam": 0},
    "lang": {"en": 3, ("code", "en"): 1},
    "source": {},
}
SUPPLY = {
    ("web", "en", "large"): 10_000,
    ("web", "en", "small"): 50,
    ("web", "de", "only"): 10_000,
    ("code", "en", "only"): 500,
    ("code", None, "only"): 100,
    ("spam", "en", "only"): 10_000,
}


def draw(seed: int, epoch: int, doc_id: int) -> int:
    state = 42
    for value in (seed, epoch, doc_id):
        state = xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True), state)
    return (state + 2**63) % 2**64


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        pytest.param(160, [30, 30, 20, 40, 40], id="no shortage"),
        pytest.param(
            800, [250, 50, 100, 300, 100], id="siblings make up for a shortage"
        ),
        pytest.param(
            2600,
            [1450, 50, 500, 500, 100],
            id="an exhausted domain leaves the rest to the other",
        ),
        pytest.param(
            10**9, [10_000, 50, 10_000, 500, 100], id="the whole tree is short"
        ),
    ],
)
def test_allocate_budgets_matches_expected_values(spark, total, budgets):
    leaves_df = create_literal_df(
        spark, SUPPLY.items(), "path array<string>, supply long"
    )
    assert_same_rows(
        allocate_budgets(leaves_df, MixtureConfig(WEIGHTS, total)),
        zip(map(list, SUPPLY), budgets),
    )


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_each_leaf_samples_in_seeded_order_until_budget_is_met(spark, broadcast_bytes):
    rng = Random(0)
    paths = rng.choices(list(SUPPLY), [60, 1, 15, 10, 3, 5], k=3000)
    rows = [(doc_id, *path, rng.randrange(1, 200)) for doc_id, path in enumerate(paths)]
    docs_df = create_literal_df(
        spark, rows, "doc_id long, domain string, lang string, source string, size int"
    )
    config = MixtureConfig(WEIGHTS, total_tokens=170_001, max_epochs=2.5, seed=7)
    mixed_df = mix_sources(docs_df.repartition(5), config, col("size"), broadcast_bytes)
    assert_native_plan(mixed_df)
    mixed_rows = mixed_df.collect()

    budgets = {row[1:4]: row.leaf_budget for row in mixed_rows}
    expected = []
    assert sum(budgets.values()) == 170_001 and {row.epoch for row in mixed_rows} == {
        0,
        1,
        2,
    }
    for path, remaining_tokens in budgets.items():
        sizes = {row[0]: row[4] for row in rows if row[1:4] == path}
        assert remaining_tokens <= 2.5 * sum(sizes.values())
        samples = (
            (doc, epoch)
            for epoch in count()
            for doc in sorted(sizes, key=lambda doc: draw(7, epoch, doc))
        )
        while remaining_tokens > 0:
            expected.append(next(samples))
            remaining_tokens -= sizes[expected[-1][0]]
    assert_same_rows([(row.doc_id, row.epoch) for row in mixed_rows], expected)


def test_mix_sources_handles_edge_cases_and_empty_input(spark):
    valid_rows = [
        (1, "a b", "twins"),
        (1, "a b", "twins"),
        (None, "c\td\ne", None),
        (2, "w " * 100_000, "long"),
    ]
    rows = [*valid_rows, (3, None, "twins"), (4, " ", "blank")]
    docs_df = with_extra_columns(
        create_literal_df(spark, rows, "doc_id long, text string, source string"),
        "path",
        "rest",
        "Epoch",
    )
    config = MixtureConfig({"source": {}}, total_tokens=3)
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.columns == [
        *docs_df.columns[:-1],
        "epoch",
        "n_tokens",
        "leaf_budget",
    ]
    expected = [(*row, "theirs", 0, len(row[1].split())) for row in valid_rows]
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source", "path", "epoch", "n_tokens"),
        expected,
    )
    assert mix_sources(docs_df.limit(0), MixtureConfig({"source": {}})).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig({"source": {"a": -1}})


def test_training_mixture_matches_domain_weights(spark, corpus_dir):
    domain_tokens = Counter()
    for row in training_mixture(spark, corpus_dir).collect():
        domain_tokens[row.domain] += row.n_tokens
    total_words = sum(
        len(row.text.split())
        for row in read_table(spark, corpus_dir, "documents").collect()
    )
    assert (
        TRAINING_MIX.corpus_share
        <= domain_tokens.total() / total_words
        < TRAINING_MIX.corpus_share + 0.15
    )
    shares = {
        domain: 100 * n_tokens / domain_tokens.total()
        for domain, n_tokens in domain_tokens.items()
    }
    assert shares == pytest.approx(TRAINING_MIX.weights["domain"], abs=5)
