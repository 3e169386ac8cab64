import re
from itertools import groupby
from random import Random

import pytest

from stagetrace.llm.decontamination import drop_contaminated, find_contamination
from stagetrace.llm.queries import benchmark_overlap
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    assert_native_plan,
    documents,
    prose,
    with_extra_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_search(text: str | None, items: list[tuple]) -> tuple:
    """Compute the expected overlap by comparing each benchmark item's n-grams at every position in `text`."""
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in items
        if tokenize_words(item_text)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start + 1, start + ngram_size + 1))
                matched_ids.add(item_id)
    spans = [
        [position for _, position in group]
        for _, group in groupby(
            enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return (
        len(words),
        [(span[0], span[-1]) for span in spans],
        len(matched_positions),
        sorted(matched_ids - {None}),
    )


@pytest.mark.parametrize(
    ("gram_words", "broadcast_bytes"), [(5, 2**25), (2, 0), (12, 2**25)]
)
def test_winnowing_matches_brute_force_search(spark, gram_words, broadcast_bytes):
    random = Random(gram_words)

    def generate_repetitive_text(word_count: int) -> str:
        """Generate text from a tiny vocabulary to force hash ties and repeated n-grams."""
        return "".join(
            random.choice(["a ", "A-", "b\n", "b, ", "é_"]) for _ in range(word_count)
        )

    passages = [
        generate_repetitive_text(word_count) for word_count in (4, 7, 9, 10, 11, 40)
    ] + [prose(random, 30) for _ in range(6)]
    items = [
        *enumerate([*passages, "z " * 14, "É", "İ ß", None, "", "?!", passages[-1]]),
        (None, TWELVE_WORDS),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "z " * 9,
        "Z " * 10,
        "z " * 500,
        TWELVE_WORDS,
        *(generate_repetitive_text(word_count) for word_count in range(0, 200, 5)),
    ]
    for passage in passages[6:] * 8:
        start = random.randrange(20)
        length = random.choice([9, 10, 11, 25])
        excerpt = " ".join(passage.split()[start : start + length]).title()
        prefix, suffix = (prose(random, random.randrange(4), "bb") for _ in range(2))
        texts.append(f"{prefix} {excerpt}. {suffix}")
    texts.append(f"{prose(random, 20_000, 'cc')} {passages[-1]}")

    benchmark = with_extra_columns(
        create_literal_df(spark, items * 2, ITEMS_SCHEMA), "doc_id", "words"
    )
    docs = with_extra_columns(
        documents(spark, texts), "item_id", "words", "width", "window"
    )
    result = find_contamination(
        docs.union(docs), benchmark, 10, gram_words, broadcast_bytes
    )
    assert_native_plan(result)
    actual = [
        (row.doc_id, row.n_words, [*map(tuple, row.spans)], row.n_hit, row.item_ids)
        for row in result.collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force_search(text, items))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_detects_contamination_in_skewed_data_without_broadcast(spark):
    ten_words = TWELVE_WORDS.rsplit(" ", 2)[0]
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id", f"concat(id, IF(id < 45000, ' {ten_words}', '')) AS text"
    )
    result = find_contamination(
        docs,
        create_literal_df(spark, [(7, TWELVE_WORDS)], ITEMS_SCHEMA),
        broadcast_bytes=0,
    )
    assert_same_rows(
        result.groupBy("n_hit", "item_ids").count(), [(10, [7], 45_000), (0, [], 5_000)]
    )


def test_drops_only_contaminated_rows(spark):
    nine_words = TWELVE_WORDS.rsplit(" ", 3)[0]
    clean_rows = [(1, nine_words), (1, nine_words), (None, "no id"), (3, None)]
    docs = create_literal_df(
        spark,
        [*clean_rows, (1, TWELVE_WORDS), (None, f"So: {nine_words.upper()}, ten!")],
        DOCS_SCHEMA,
    )
    result = drop_contaminated(
        with_extra_columns(docs, "text_hash", "n_hit"),
        create_literal_df(spark, [(0, TWELVE_WORDS)], ITEMS_SCHEMA),
    )
    assert_same_rows(
        result,
        with_extra_columns(
            create_literal_df(spark, clean_rows, DOCS_SCHEMA), "text_hash", "n_hit"
        ),
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [TWELVE_WORDS])
    benchmark = create_literal_df(spark, [(0, TWELVE_WORDS)], ITEMS_SCHEMA)
    assert_same_rows(
        find_contamination(docs, benchmark.limit(0)).drop("text_hash"),
        [(0, 12, [], 0, [])],
    )
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []


def test_benchmark_overlap_matches_duckdb(spark, corpus_dir):
    assert_matches_statement(
        benchmark_overlap(spark, corpus_dir), "benchmark_overlap", corpus_dir
    )
