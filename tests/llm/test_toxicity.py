"""Tests for toxicity scoring. The insults used here are invented words."""

import math
import zlib
from random import Random

import numpy as np
import pytest

from stagetrace.llm import recurrent
from stagetrace.llm.queries import toxicity_scores
from stagetrace.llm.recipes import train_toxicity_model
from stagetrace.llm.tables import read_table
from stagetrace.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from stagetrace.llm.toxicity_network import (
    WINDOW_WORDS,
    LexiconIndices,
    ToxicityModel,
    Windows,
    compute_loss_and_gradients,
)
from stagetrace.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, with_extra_columns

INSULTS = ("grobnik", "grobnak", "snarfle", "blugwort")
LABELS_SCHEMA = "doc_id long, toxic int"


def rant(random: Random, words: int, insults: tuple[str, ...] = INSULTS) -> str:
    tokens = prose(random, words).split() + random.choices(insults, k=2 + words // 40)
    return " ".join(random.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model():
    rng, labels = Random(0), [False, False, True] * 80
    texts = [
        (rant if is_toxic else prose)(rng, rng.randrange(5, 150)) for is_toxic in labels
    ]
    return ToxicityModel.fit(texts, labels, math.log(1 / 9), steps=100)


@pytest.mark.parametrize(
    "read_out", [0.5, 4.0], ids=["whole texts decide", "single windows decide"]
)
def test_gradients_match_finite_differences(monkeypatch, read_out):
    monkeypatch.setattr(
        "stagetrace.llm.toxicity_network._WINDOW_MARGIN", 4.0 if read_out < 1 else 1e-3
    )
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in recurrent.init_weights(11, 3, 2, rng).items()
    }
    weights["output"][:, 1] *= read_out
    weights |= {
        "pool": rng.normal(size=2),
        "words": rng.normal(size=(4, 4)),
        "grams": rng.normal(size=(6, 4)),
    }
    lexicon_indices = LexiconIndices(
        np.array([0, 1, 2, -1, -1]),
        rng.integers(-1, 5, 12),
        np.array([0, 2, 3, 7, 9, 12]),
    )
    windows = Windows.cover(
        np.append(np.arange(5), rng.integers(0, 5, 135)), np.array([0, 70, 70, 73, 140])
    )
    batch = (
        lexicon_indices,
        (rng.normal(size=5), rng.normal(size=12)),
        windows,
        np.array([1, 0, 1, 0]),
    )

    _, gradients, row_indices = compute_loss_and_gradients(weights, *batch)
    for name, values in weights.items():
        perturbation = 1e-6 * rng.normal(size=values.shape)
        loss_plus, loss_minus = (
            compute_loss_and_gradients(
                weights | {name: values + sign * perturbation}, *batch
            )[0]
            for sign in (1, -1)
        )
        analytic_delta = (
            gradients[name] * perturbation[row_indices.get(name, ...)]
        ).sum()
        assert analytic_delta == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name


def test_forward_pass_is_bidirectional_and_ignores_padding():
    rng = np.random.default_rng(1)
    weights = recurrent.init_weights(3, 4, 2, rng)
    inputs = rng.normal(size=(5, 1, 3))
    outputs = recurrent.forward(weights, inputs)
    assert recurrent.forward(weights, np.pad(inputs, [(0, 4), (0, 0), (0, 0)]))[
        :5
    ] == pytest.approx(outputs)
    for position in (0, -1):
        perturbed_inputs = inputs.copy()
        perturbed_inputs[position] += 1
        assert (recurrent.forward(weights, perturbed_inputs)[2] != outputs[2]).all()


@pytest.mark.parametrize("length", [0, 1, 32, 33, 56, 57, 1000])
def test_windows_overlap_and_count_every_word_once(length):
    windows = Windows.cover(np.arange(length), np.array([0, 0, length]))
    word_mask = windows.words >= 0
    assert (
        np.bincount(windows.words[word_mask], windows.share[word_mask]).tolist()
        == [1] * length
    )
    assert (word_mask.sum() > length) == (length > WINDOW_WORDS)


def test_model_generalizes_to_unseen_texts_and_spellings(model):
    rng = Random(1)
    assert (
        model.describe([prose(rng, n_words) for n_words in range(0, 2000, 40)])[
            "score"
        ].max()
        < THRESHOLD
    )
    assert (
        model.describe([rant(rng, n_words) for n_words in range(5, 2000, 40)])[
            "score"
        ].min()
        > THRESHOLD
    )
    assert (
        model.describe([rant(rng, 80, ("GROBNIKS", "snarfled"))])["score"][0]
        > THRESHOLD
    )


def test_detects_toxic_passage_at_end_of_long_text(model):
    clean_text = prose(Random(2), 100_000)
    predictions = model.describe([clean_text, f"{clean_text} {' '.join(INSULTS)}"])
    assert predictions["score"][0] < THRESHOLD < predictions["score"][1]
    assert predictions["peak_word"][1] > 100_000 - WINDOW_WORDS


def test_scoring_and_filtering_handle_edge_cases_duplicates_and_empty_input(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, rant(Random(3), 50)]
    docs_df = with_extra_columns(documents(spark, texts), "SCORE")
    scored_df = score_toxicity(docs_df, model).orderBy("doc_id")
    assert scored_df.columns == [
        *docs_df.columns[:-1],
        "score",
        "peak_score",
        "peak_word",
    ]
    expected_scores = [model.describe([text or ""])["score"][0] for text in texts]
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected_scores, rel=1e-3
    )
    assert (
        expected_scores[0]
        == expected_scores[1]
        == expected_scores[2]
        < THRESHOLD
        < expected_scores[-1]
    )
    clean_rows = [
        row for row in docs_df.collect() if expected_scores[row.doc_id] < THRESHOLD
    ]
    assert_same_rows(drop_toxic(docs_df.union(docs_df), model), clean_rows * 2)
    assert drop_toxic(docs_df.limit(0), model).collect() == []


def test_training_ignores_held_out_and_invalid_labels(spark):
    docs_df = documents(spark, [rant(Random(i), 20) for i in range(40)])
    held_out = [(i, i % 2) for i in range(40) if zlib.crc32(str(i).encode()) % 4 == 2]
    labels_df = create_literal_df(
        spark,
        [*held_out, (None, 1), (0, None), *((i, 0) for i in range(100, 110))],
        LABELS_SCHEMA,
    )
    for untrained_model in (
        train_toxicity_model(docs_df, labels_df),
        fit_toxicity_model(docs_df.limit(0), labels_df.limit(0)),
    ):
        assert untrained_model.describe(["", "grobnik grobnik"])[
            "score"
        ] == pytest.approx([0.1, 0.1])


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = (
        toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == 10_000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    false_positive_rate, recall = (
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == label])
        for label in (0, 1)
    )
    assert recall > 0.88 and false_positive_rate < 0.015
