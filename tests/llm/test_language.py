import zlib
from dataclasses import replace
from random import Random

import pytest

from stagetrace.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from stagetrace.llm.queries import document_languages
from stagetrace.llm.recipes import train_language_model
from stagetrace.llm.tables import read_table
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_extra_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model():
    random, labels = Random(0), list(SYLLABLES) * 30
    return LanguageModel.fit(
        [prose(random, 80, language) for language in labels], labels
    )


@pytest.mark.parametrize(
    "words",
    [
        {"bb": 5},
        {"aa": 300, "cc": 100},
        {"cc": 500, "aa": 300, "bb": 200},
        {"aa": 950, "bb": 50},
    ],
)
def test_detects_languages_and_proportions_in_mixed_text(model, words):
    random = Random(1)
    mixed_words = " ".join(
        prose(random, count, language) for language, count in words.items()
    ).split()
    random.shuffle(mixed_words)
    (detected,) = model.describe([" ".join(mixed_words)])["languages"]
    assert [language for language, _ in detected] == list(words)
    assert dict(detected) == pytest.approx(
        {language: count / len(mixed_words) for language, count in words.items()},
        abs=0.02,
    )


def test_penalty_prevents_single_foreign_word_from_adding_language(model):
    text = prose(Random(2), 200) + " schungber"
    assert model.describe([text])["languages"] == [[("aa", 1.0)]]
    assert [
        language
        for language, _ in replace(model, penalty=0.1).describe([text])["languages"][0]
    ] == ["aa", "bb"]


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    random = Random(3)
    texts = [
        prose(random, 5000, "aa") + " " + prose(random, 60_000, "cc"),
        prose(random, 9, "bb"),
        "",
        "ri",
    ]
    batch_predictions = model.describe(texts)
    assert batch_predictions["lang_pred"][:3] == ["cc", "bb", "und"]
    assert batch_predictions["score"] == pytest.approx(
        [model.describe([text])["score"][0] for text in texts]
    )


def test_handles_edge_cases_duplicates_and_empty_input(spark, model):
    clean_text = prose(Random(4), 30, "bb")
    docs = with_extra_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, "\u0301", "Совсем другой алфавит", clean_text]
        ),
        "Score",
        "languages",
    )
    predictions = {row.text: row for row in identify_languages(docs, model).collect()}
    assert {text for text, row in predictions.items() if row.lang_pred == "und"} == {
        *EDGE_CASE_TEXTS[:5],
        "\u0301",
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score < 1
        for row in predictions.values()
    )
    assert predictions["Совсем другой алфавит"].lang_pred == "aa"

    candidate_docs = docs.where(f"doc_id < 5 OR doc_id >= {len(EDGE_CASE_TEXTS)}")
    filtered_docs = filter_by_language_score(
        candidate_docs.union(candidate_docs), model
    )
    assert_same_rows(filtered_docs, docs.where(docs.text == clean_text).collect() * 2)
    assert filter_by_language_score(docs.limit(0), model).collect() == []


def test_trains_only_on_labelled_texts_outside_holdout_set(spark):
    rows = [
        (
            doc_id,
            "some words",
            "secret" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else "open",
        )
        for doc_id in range(30)
    ]
    rows += [(None, "no id", "a"), (40, "text", None)]
    rows += [(doc_id, text, "b") for doc_id in range(30, 40) for text in (None, "42")]
    assert train_language_model(
        create_literal_df(spark, rows, LABELLED_SCHEMA)
    ).languages == ["open"]
    empty_model = fit_language_model(create_literal_df(spark, [], LABELLED_SCHEMA))
    assert empty_model.describe(["some words"])["lang_pred"] == ["und"]


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    rows = (
        document_languages(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == 1000 and sum(is_correct) / len(is_correct) > 0.99
