"""Language identification for documents that may mix languages.

Each language has a character n-gram model that assigns a likelihood to every word. A document is modelled as a
mixture: each word comes from one language, in proportions estimated by expectation-maximisation (EM). More
languages always fit better, so a language is added only if it raises the likelihood by more than a penalty.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct

from stagetrace.llm.sampling import Sample, fit_on_sample
from stagetrace.llm.words import TokenizedTexts, segment_ids
from stagetrace.llm.workers import apply_text_model

UNDETERMINED = "und"
MIN_SCORE = 0.5
SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 12 << 20

_ALPHABET = r"[\p{L}\p{M}]"
_LETTER = regex.compile(r"\p{L}")
_MAX_NGRAM_LENGTH = 4
_MAX_NGRAMS = 1 << 17
_SMOOTHING = 8.0
_MIN_LOG_RATIO = -12.0
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 200
_BATCH_BYTES_TIMES_LANGUAGES = 8 << 20
_CHARACTERS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """Counts of each n-gram in `grams` per language. The last row of `counts` is for out-of-vocabulary n-grams.

    Each additional language in a document of n words costs `penalty` times (1 + ln n) in log-likelihood.
    """

    languages: list[str]
    grams: pd.Index
    counts: np.ndarray
    penalty: float = 5.0

    @classmethod
    def fit(cls, texts: Sequence[str], labels: Sequence[str]) -> Self:
        columns = {}
        for language in sorted(set(labels)):
            words = TokenizedTexts.split(
                [text for text, label in zip(texts, labels) if label == language],
                _ALPHABET,
            )
            if words.distinct:
                columns[language] = _count_ngrams(words).nlargest(_MAX_NGRAMS)
        if not columns:
            return cls([], pd.Index([], np.uint64), np.zeros((1, 0), np.float32))
        scaled_counts = pd.concat(
            [column / column.max() for column in columns.values()]
        )
        grams = scaled_counts.groupby(level=0).max().nlargest(_MAX_NGRAMS).index
        counts = np.stack(
            [
                column.reindex(grams, fill_value=0).to_numpy(np.float32)
                for column in columns.values()
            ],
            1,
        )
        return cls(list(columns), grams, np.pad(counts, [(0, 1), (0, 0)]))

    def describe(self, texts: Sequence[str]) -> dict[str, Sequence]:
        valid_indices = [
            i for i, text in enumerate(texts) if self.languages and _LETTER.search(text)
        ]
        mixtures = [[] for _ in texts]
        scores = np.zeros(len(texts))
        if valid_indices:
            shares, scores[valid_indices] = self._infer(
                [texts[i] for i in valid_indices]
            )
            for i, row in zip(valid_indices, shares.tolist()):
                detected = [
                    (language, share)
                    for language, share in zip(self.languages, row)
                    if share > 0
                ]
                mixtures[i] = sorted(detected, key=lambda entry: -entry[1])
        predictions = [
            mixture[0][0] if mixture else UNDETERMINED for mixture in mixtures
        ]
        return {"lang_pred": predictions, "score": scores, "languages": mixtures}

    def _infer(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.split(texts, _ALPHABET)
        log_likelihood, is_known = self._word_likelihoods(words)
        # Clip each word's log-likelihood ratio, or a single foreign name would add another language to the mixture.
        log_ratio = np.maximum(
            log_likelihood - log_likelihood.max(axis=1, keepdims=True), _MIN_LOG_RATIO
        )
        log_ratio[~is_known] = 0
        text, word, count = words.counts()
        bags = _Bags(
            np.exp(log_ratio.T, dtype=np.float32, order="C").take(word, axis=1),
            count,
            np.bincount(text),
        )
        shares = _select_mixtures(bags, self.penalty)
        # Smooth the top share with one uniformly distributed pseudo-word to lower the score of very short texts.
        top_language_words = shares.max(axis=0) * bags.total(is_known[word])
        return shares.T, (top_language_words + 1 / len(self.languages)) / (
            bags.total(1) + 1
        )

    def _word_likelihoods(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's log-likelihood per language, and whether most of its characters are known."""
        ngram_indices = [
            tuple(map(self.grams.get_indexer, pair))
            for pair in words.grams(_MAX_NGRAM_LENGTH)
        ]
        word_ids = segment_ids(words.word_bounds)
        log_likelihood = np.zeros((words.distinct, len(self.languages)))
        for start in range(0, len(word_ids), _CHARACTERS_PER_BATCH):
            batch = slice(start, start + _CHARACTERS_PER_BATCH)
            probability = np.float32(1 / _MAX_NGRAMS)
            for context, gram in ngram_indices:
                context_counts = self.counts.take(context[batch], axis=0)
                ngram_counts = np.minimum(
                    self.counts.take(gram[batch], axis=0), context_counts
                )
                probability = (ngram_counts + _SMOOTHING * probability) / (
                    context_counts + _SMOOTHING
                )
            word_starts = np.flatnonzero(np.diff(word_ids[batch], prepend=-1))
            log_likelihood[word_ids[batch][word_starts]] += np.add.reduceat(
                np.log(probability), word_starts
            )
        unknown_counts = np.bincount(word_ids, ngram_indices[0][1] < 0)
        return log_likelihood, 2 * unknown_counts < np.diff(words.word_bounds) - 1


def fit_language_model(
    docs: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Fit a model to predict `lang` on a class-balanced sample of `docs`, capped by `max_documents` and `max_bytes`.

    Rows with a null `doc_id`, `text` or `lang` are ignored, and duplicate texts count once.
    """

    def fit(sample: Sample) -> LanguageModel:
        return LanguageModel.fit(sample.texts, sample.labels)

    return fit_on_sample(
        fit, docs, docs.selectExpr("doc_id", "lang AS label"), max_documents, max_bytes
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `languages` (`lang` and `share` of the words, largest first), `lang_pred` and `score` for each full `text`.

    `lang_pred` is the top language, with ties broken alphabetically. `score`, from 0 to 1, is its share of the
    words, smoothed for very short texts. Words in a script that the model has never seen lower the score.

    A text that is null or has no letters gets `und`, score 0 and no languages, as does every text if the model has
    no languages. Rows are scored independently, so duplicates are kept and empty input gives empty output. Other
    columns pass through unchanged, including nulls, but the three output columns replace any with the same names.
    """
    output_schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return apply_text_model(
        docs,
        model,
        output_schema,
        _BATCH_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs`, unchanged, where one of the model's languages scores at least `min_score`."""
    scored = identify_languages(docs.select("text", struct("*").alias("row")), model)
    return scored.where((size("languages") > 0) & (col("score") >= min_score)).select(
        "row.*"
    )


def _count_ngrams(words: TokenizedTexts) -> pd.Series:
    """Count each n-gram. A word counts once per text, so that no single text can dominate a language."""
    doc_freqs = np.bincount(words.counts()[1]).repeat(np.diff(words.word_bounds))
    counts = [
        pd.Series(doc_freqs).groupby(hashes).sum()
        for pair in words.grams(_MAX_NGRAM_LENGTH)
        for hashes in pair
    ]
    return pd.concat(counts).groupby(level=0).max()


@dataclass(frozen=True)
class _Bags:
    """Bags of words, as contiguous runs of `sizes` distinct words with each word's `count` and `likelihood` column."""

    likelihood: np.ndarray
    count: np.ndarray
    sizes: np.ndarray

    def total(self, per_word: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(
            per_word * self.count, np.cumsum(self.sizes) - self.sizes, axis=-1
        )

    def only(self, doc_mask: np.ndarray) -> "_Bags":
        word_mask = np.repeat(doc_mask, self.sizes)
        return _Bags(
            self.likelihood.compress(word_mask, axis=1),
            self.count[word_mask],
            self.sizes[doc_mask],
        )

    def joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihood * np.repeat(
            shares.astype(np.float32), self.sizes, axis=1
        )


def _estimate_shares(bags: _Bags, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's `allowed` languages and return the shares and their log-likelihood."""
    shares = allowed / allowed.sum(axis=0)
    active_indices = np.arange(len(bags.sizes))
    active_bags = bags
    for _ in range(_MAX_ITERATIONS):
        joint = active_bags.joint(shares[:, active_indices])
        new_shares = active_bags.total(joint / joint.sum(axis=0))
        new_shares /= new_shares.sum(axis=0)
        unconverged = (
            np.abs(new_shares - shares[:, active_indices]).max(axis=0) > _TOLERANCE
        )
        shares[:, active_indices] = new_shares
        if not unconverged.any():
            break
        if not unconverged.all():
            active_indices = active_indices[unconverged]
            active_bags = active_bags.only(unconverged)
    return shares, bags.total(np.log(bags.joint(shares).sum(axis=0)))


def _select_mixtures(bags: _Bags, penalty: float) -> np.ndarray:
    """Return the shares, per language and document, of the language set with the best penalised likelihood.

    The search starts from the best single language, then tries the top 2, 3, ... of the unconstrained mixture.
    That mixture's likelihood is an upper bound, so the search stops once the penalised bound cannot beat the best.
    """
    single_scores = bags.total(np.log(bags.likelihood))
    shares = np.eye(len(single_scores))[:, single_scores.argmax(axis=0)]
    best_scores = single_scores.max(axis=0)
    unconstrained_shares, upper_bound = _estimate_shares(
        bags, np.ones_like(single_scores)
    )
    rank = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    cost = penalty * (1 + np.log(bags.total(1)))
    for num_extra in range(1, len(single_scores)):
        can_improve = upper_bound - num_extra * cost > best_scores
        if not can_improve.any():
            break
        candidate_shares, scores = _estimate_shares(
            bags.only(can_improve), rank[:, can_improve] <= num_extra
        )
        scores -= num_extra * cost[can_improve]
        is_better = scores > best_scores[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        shares[:, improved], best_scores[improved] = (
            candidate_shares[:, is_better],
            scores[is_better],
        )
    return shares
