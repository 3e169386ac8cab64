from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from stagetrace.llm.components import connected_components
from stagetrace.llm.joins import lookup_join
from stagetrace.llm.sampling import fit_on_sample
from stagetrace.llm.words import TokenizedTexts
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows


def test_lookup_join_salts_hot_and_null_keys_when_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = session.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(
        skewed_df, lookup_df, "key", "id", broadcast_bytes=0, rows_per_salt=10
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in rows], skewed_df.join(lookup_df, "key", "left")
    )
    assert max(Counter(row.task for row in rows).values()) < 600


@pytest.mark.parametrize("broadcast_bytes", [1000, 10**6])
def test_finds_connected_components_of_chain_star_and_pair(spark, broadcast_bytes):
    components = [list(range(300)), list(range(-500, -1)), [2**63 - 1, -(2**63)]]
    edges = [
        *pairwise(components[0]),
        *((-2, node) for node in components[1]),
        components[2],
        components[2][::-1],
        (999, 999),
    ]
    actual = defaultdict(set)
    for node, component_id in connected_components(
        create_literal_df(spark, edges, "a long, b long"), broadcast_bytes
    ).collect():
        actual[component_id].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, components))


def test_sample_is_balanced_and_respects_document_and_byte_limits(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "lpad(id, 10, 'x') AS text", "id % 30 = 0 AS label"
    )
    draw_sample = partial(fit_on_sample, lambda sample: sample)
    count_limited = draw_sample(
        docs, docs.select("doc_id", "label"), max_documents=120, max_bytes=10**6
    )
    assert len(count_limited.texts) == 120 and 45 < sum(count_limited.labels) < 75
    assert count_limited.population == {False: 2900, True: 100}
    size_limited = draw_sample(
        docs.repartition(3),
        docs.select("doc_id", "label"),
        max_documents=120,
        max_bytes=700,
    )
    assert size_limited.texts == count_limited.texts[:70]
    with pytest.raises(ValueError, match="at most 256 labels"):
        draw_sample(docs, docs.selectExpr("doc_id", "doc_id AS label"), 10, 1000)


@pytest.mark.parametrize("seed", range(20))
def test_tokenization_matches_python_reference(seed):
    random = Random(seed)
    texts = [
        "".join(random.choices("aAbÉé語 .\0", k=random.randrange(12)))
        for _ in range(random.randrange(6))
    ]
    tokenized = TokenizedTexts.split(texts, r"[\p{L}]")
    vocabulary = "".join(map(chr, tokenized.characters)).split("\0")
    actual = [
        [vocabulary[token] for token in tokenized.tokens[start:end]]
        for start, end in pairwise(tokenized.text_bounds)
    ]
    assert actual == [
        "".join(char if char.isalpha() else " " for char in text).lower().split()
        for text in texts
    ]
    assert (
        len(np.unique(tokenized.hashes()))
        == tokenized.distinct
        == len({word for words in actual for word in words})
    )
