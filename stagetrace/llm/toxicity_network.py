"""Toxicity classifier: a bidirectional GRU over word and character n-gram features, with attention pooling.

Each word is represented by its word embedding and the mean embedding of its character n-grams, so that new
spellings of a known insult are recognised. Each embedding is paired with a count-based evidence score of how
strongly the word or n-gram indicates toxicity in the training sample, so a few hundred labels are enough.

The GRU runs over overlapping windows and outputs a score and an attention weight per word. Scores are pooled per
window and over the whole text, with a learned null attention weight in the denominator that suppresses a single
borderline word but not several. The text's logit is the maximum of the pooled logits, so abuse is detected
whether it is spread across the text or concentrated in one passage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from stagetrace.llm import recurrent
from stagetrace.llm.recurrent import Weights, sigmoid
from stagetrace.llm.words import TokenizedTexts, segment_ids, spans

WINDOW_WORDS = 32
STRIDE_WORDS = 24
TRAINING_STEPS = 200

_ALPHABET = r"[\p{L}\p{M}\p{N}]"
_NGRAM_LENGTHS = (5, 7)
_EMBEDDING_DIM = 4
_HIDDEN_DIM = 12
_ATTENTION_GAIN = 3.0
# A text has many windows, so a window's logit must exceed the whole-text logit by this margin to override it.
_WINDOW_MARGIN = 4.0
_MAX_FEATURES = 1 << 17
# A toxicity marker is this many times as frequent in toxic texts as in clean ones. Few features are markers.
_MARKER_LIFT = 50.0
_MARKER_PRIOR_LOGIT = -6.0
_NUM_FOLDS = 12
_TRAINING_BATCH_SIZE = 24
_LEARNING_RATE = 0.02
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of word or n-gram hashes and their `evidence` scores; the last score is for unknown features."""

    keys: pd.Index
    evidence: np.ndarray

    @classmethod
    def gather(
        cls,
        hashes: np.ndarray,
        offsets: np.ndarray,
        tokenized: TokenizedTexts,
        labels: np.ndarray,
    ) -> tuple[Self, np.ndarray]:
        """Build a lexicon from feature counts, counting each distinct word once per text.

        The features of distinct word j are `hashes[offsets[j] : offsets[j + 1]]`. Also returns the out-of-fold
        evidence for each fold. Training on it avoids target leakage, so the evidence behaves as on unseen texts.
        """
        (feature_ids, keys), lengths = pd.factorize(
            hashes, size_hint=_MAX_FEATURES
        ), np.diff(offsets)
        unique_tokens = [
            np.unique(tokens)
            for tokens in np.split(tokenized.tokens, tokenized.text_bounds[1:-1])
        ]

        def count_features(label: int, fold: int) -> np.ndarray:
            selected = (
                unique_tokens[i]
                for i in range(fold, len(labels), _NUM_FOLDS)
                if labels[i] == label
            )
            word_ids = np.concatenate([tokenized.tokens[:0], *selected])
            return np.bincount(
                feature_ids[spans(offsets[word_ids], lengths[word_ids])],
                minlength=len(keys),
            )

        totals = sum(count_features(*group) for group in np.ndindex(2, _NUM_FOLDS))
        top_features = np.argsort(-totals, kind="stable")[
            : min(_MAX_FEATURES, np.count_nonzero(totals > 1))
        ]
        counts = np.zeros((2, _NUM_FOLDS, len(top_features) + 1), np.float32)
        for group in np.ndindex(2, _NUM_FOLDS):
            counts[group][:-1] = count_features(*group)[top_features]
        class_counts = counts.sum(axis=1, keepdims=True)
        return cls(
            pd.Index(keys[top_features]), _marker_evidence(class_counts)[0]
        ), _marker_evidence(class_counts - counts)


@dataclass(frozen=True)
class LexiconIndices:
    """Lexicon row indices: word j has `word_rows[j]` and `gram_rows[gram_bounds[j] : gram_bounds[j + 1]]`."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray

    def take(self, word_ids: np.ndarray) -> Self:
        lengths = self.gram_bounds[word_ids + 1] - self.gram_bounds[word_ids]
        ngram_rows = self.gram_rows[spans(self.gram_bounds[word_ids], lengths)]
        return type(self)(
            self.word_rows[word_ids], ngram_rows, np.append(0, np.cumsum(lengths))
        )

    def inputs(
        self, weights: Weights, word_evidence: np.ndarray, ngram_evidence: np.ndarray
    ) -> np.ndarray:
        """Return one input vector per word, followed by a zero vector for padding."""
        starts = self.gram_bounds[:-1]
        lengths = np.diff(self.gram_bounds).astype(np.float32)
        columns = [
            weights["words"].take(self.word_rows, axis=0),
            np.add.reduceat(weights["grams"].take(self.gram_rows, axis=0), starts)
            / lengths[:, None],
            word_evidence,
            np.maximum.reduceat(ngram_evidence, starts),
            np.ones_like(lengths),
        ]
        return np.pad(np.column_stack(columns), [(0, 1), (0, 0)])

    def gradients(
        self, grad_inputs: np.ndarray
    ) -> tuple[Weights, dict[str, np.ndarray]]:
        """Return the sparse embedding gradients and their row indices, given each word's input gradient."""
        lengths = np.diff(self.gram_bounds)
        grad_ngrams = np.repeat(
            grad_inputs[:, _EMBEDDING_DIM : 2 * _EMBEDDING_DIM] / lengths[:, None],
            lengths,
            axis=0,
        )
        (word_codes, word_rows), (ngram_codes, ngram_rows) = pd.factorize(
            self.word_rows
        ), pd.factorize(self.gram_rows)
        gradients = {
            "words": _sum_by_group(word_codes, grad_inputs[:, :_EMBEDDING_DIM]),
            "grams": _sum_by_group(ngram_codes, grad_ngrams),
        }
        return gradients, {"words": word_rows, "grams": ngram_rows}


@dataclass(frozen=True)
class Windows:
    """Sliding windows over a batch of texts; text i has windows `bounds[i]` to `bounds[i + 1]`, at least one.

    `words` has shape (step, window) and holds word ids, padded with -1 past the end of the text. `share` weights
    each token in whole-text pooling by the reciprocal of the number of windows that contain it.
    """

    words: np.ndarray
    share: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cover(cls, tokens: np.ndarray, text_bounds: np.ndarray) -> Self:
        excess_lengths = np.maximum(np.diff(text_bounds) - WINDOW_WORDS, 0)
        bounds = np.append(0, np.cumsum(1 + -(-excess_lengths // STRIDE_WORDS)))
        text_ids = segment_ids(bounds)
        starts = (
            text_bounds[text_ids]
            + (np.arange(len(text_ids)) - bounds[text_ids]) * STRIDE_WORDS
        )
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        positions[positions >= text_bounds[text_ids + 1]] = len(tokens)
        overlap_weights = (1 / np.bincount(positions.ravel())).astype(np.float32)
        return cls(
            np.append(tokens, -1).take(positions),
            overlap_weights.take(positions),
            bounds,
        )


class AttentionPooling:
    """Attention pooling of the GRU's outputs into one logit per window and one per text."""

    def __init__(self, weights: Weights, windows: Windows, outputs: np.ndarray) -> None:
        self._windows = windows
        self._votes = outputs[:, 1]
        self._attention = np.exp(_ATTENTION_GAIN * outputs[:, 0], dtype=float) * (
            windows.words >= 0
        )
        self._bias = weights["pool"][0]
        self._silence = np.exp(weights["pool"][1])
        starts = windows.bounds[:-1]
        text_attention = self._attention * windows.share
        score_sums, attention_sums = (
            np.add.reduceat(values.sum(axis=0), starts)
            for values in (text_attention * self._votes, text_attention)
        )
        self._whole = self._bias + score_sums / (attention_sums + self._silence)
        score_sums = (self._attention * self._votes).sum(axis=0)
        attention_sums = self._attention.sum(axis=0)
        window_logits = (
            self._bias + score_sums / (attention_sums + self._silence) - _WINDOW_MARGIN
        )
        self.peak = np.lexsort((-window_logits, segment_ids(windows.bounds)))[starts]
        self.peak_logits = window_logits[self.peak]
        self.logits = np.maximum(self._whole, self.peak_logits)

    def backward(self, grad_logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the gradient of the text logits to the pooling weights and the GRU's outputs."""
        text_ids = segment_ids(self._windows.bounds)
        is_peak_window = np.arange(len(text_ids)) == self.peak[text_ids]
        uses_whole_text = self.logits == self._whole
        attention = self._attention * np.where(
            uses_whole_text[text_ids], self._windows.share, is_peak_window
        )
        scale = grad_logits / (
            np.bincount(text_ids, attention.sum(axis=0)) + self._silence
        )
        pooled = self.logits - self._bias + _WINDOW_MARGIN * ~uses_whole_text
        grad_scores = attention * scale[text_ids]
        grad_outputs = np.stack(
            [
                _ATTENTION_GAIN * grad_scores * (self._votes - pooled[text_ids]),
                grad_scores,
            ],
            axis=1,
        )
        return np.array(
            [grad_logits.sum(), -self._silence * (scale @ pooled)]
        ), grad_outputs.astype(self._votes.dtype)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier trained on class-balanced batches; `prior_logit` corrects for the true class ratio."""

    words: Lexicon
    grams: Lexicon
    weights: Weights
    prior_logit: float

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: Sequence[bool],
        prior_logit: float,
        steps: int = TRAINING_STEPS,
        seed: int = 0,
    ) -> Self:
        """Train by backpropagation. If either class is missing, skip training so that every text scores the prior."""
        rng = np.random.default_rng(seed)
        labels = np.array(labels, int)
        tokenized = TokenizedTexts.split(texts, _ALPHABET)
        word_lexicon, word_evidence = Lexicon.gather(
            *_hash_words(tokenized), tokenized, labels
        )
        ngram_lexicon, ngram_evidence = Lexicon.gather(
            *_hash_ngrams(tokenized), tokenized, labels
        )
        weights = recurrent.init_weights(2 * _EMBEDDING_DIM + 3, _HIDDEN_DIM, 2, rng)
        weights["output"][:] = 0
        weights["pool"] = np.array([0, np.log(WINDOW_WORDS)], np.float32)
        weights["words"] = np.zeros(
            (len(word_lexicon.evidence), _EMBEDDING_DIM), np.float32
        )
        weights["grams"] = np.zeros(
            (len(ngram_lexicon.evidence), _EMBEDDING_DIM), np.float32
        )
        model = cls(word_lexicon, ngram_lexicon, weights, prior_logit)
        if 0 < labels.sum() < len(labels):
            model._train(tokenized, labels, (word_evidence, ngram_evidence), steps, rng)
        return model

    def describe(self, texts: Sequence[str]) -> dict[str, np.ndarray]:
        tokenized = TokenizedTexts.split(texts, _ALPHABET)
        indices = self._spell(tokenized)
        windows = Windows.cover(tokenized.tokens, tokenized.text_bounds)
        evidence = self.words.evidence.take(
            indices.word_rows
        ), self.grams.evidence.take(indices.gram_rows)
        inputs = indices.inputs(self.weights, *evidence)
        batches = np.array_split(
            windows.words, 1 + windows.bounds[-1] // _WINDOWS_PER_BATCH, axis=1
        )
        outputs = [
            recurrent.forward(self.weights, inputs.take(batch, axis=0))
            for batch in batches
        ]
        pooled = AttentionPooling(
            self.weights, windows, np.concatenate(outputs, axis=-1)
        )
        return {
            "score": sigmoid(pooled.logits + self.prior_logit),
            "peak_score": sigmoid(pooled.peak_logits + self.prior_logit),
            "peak_word": (pooled.peak - windows.bounds[:-1]) * STRIDE_WORDS + 1,
        }

    def _spell(self, tokenized: TokenizedTexts) -> LexiconIndices:
        (word_hashes, _), (ngram_hashes, offsets) = _hash_words(
            tokenized
        ), _hash_ngrams(tokenized)
        return LexiconIndices(
            self.words.keys.get_indexer(word_hashes),
            self.grams.keys.get_indexer(ngram_hashes),
            offsets,
        )

    def _train(
        self,
        tokenized: TokenizedTexts,
        labels: np.ndarray,
        out_of_fold_evidence: Sequence[np.ndarray],
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        indices, optimiser, (word_evidence, ngram_evidence) = (
            self._spell(tokenized),
            recurrent.Adam(self.weights),
            out_of_fold_evidence,
        )
        ids_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
        lengths = np.diff(tokenized.text_bounds)
        for step in range(steps):
            text_ids = np.concatenate(
                [rng.choice(ids, _TRAINING_BATCH_SIZE // 2) for ids in ids_by_class]
            )
            # A word's evidence depends on the fold of its text, so each (word, fold) pair is a separate input.
            tokens = tokenized.tokens[
                spans(tokenized.text_bounds[text_ids], lengths[text_ids])
            ]
            tokens, word_fold_keys = pd.factorize(
                tokens * np.int64(_NUM_FOLDS)
                + np.repeat(text_ids % _NUM_FOLDS, lengths[text_ids])
            )
            batch = indices.take(word_fold_keys // _NUM_FOLDS)
            word_folds = word_fold_keys % _NUM_FOLDS
            ngram_folds = word_folds.repeat(np.diff(batch.gram_bounds))
            evidence = (
                word_evidence[word_folds, batch.word_rows],
                ngram_evidence[ngram_folds, batch.gram_rows],
            )
            windows = Windows.cover(tokens, np.append(0, np.cumsum(lengths[text_ids])))
            _, gradients, rows = compute_loss_and_gradients(
                self.weights, batch, evidence, windows, labels[text_ids]
            )
            optimiser.step(
                _LEARNING_RATE * min(1, 2 * (1 - step / steps)), gradients, rows
            )


def compute_loss_and_gradients(
    weights: Weights,
    indices: LexiconIndices,
    evidence: tuple[np.ndarray, np.ndarray],
    windows: Windows,
    labels: np.ndarray,
) -> tuple[float, Weights, dict[str, np.ndarray]]:
    """Return a batch's mean cross-entropy loss, its gradients, and the embedding rows they apply to."""
    trace = []
    outputs = recurrent.forward(
        weights, indices.inputs(weights, *evidence).take(windows.words, axis=0), trace
    )
    pooled = AttentionPooling(weights, windows, outputs)
    grad_pool, grad_outputs = pooled.backward(
        (sigmoid(pooled.logits) - labels) / len(labels)
    )
    gradients, grad_inputs = recurrent.backward(weights, trace, grad_outputs)
    token_mask = windows.words >= 0
    grad_embeddings, rows = indices.gradients(
        _sum_by_group(windows.words[token_mask], grad_inputs[token_mask])
    )
    loss = np.mean(np.logaddexp(0, pooled.logits) - labels * pooled.logits)
    return loss, gradients | grad_embeddings | {"pool": grad_pool}, rows


def _marker_evidence(counts: np.ndarray) -> np.ndarray:
    """Score how likely each feature is to be a toxicity marker, from its counts in clean and toxic texts.

    The null hypothesis is that a feature has the same class distribution as all features combined. The log-odds
    against it are smoothly floored at zero, so that chance imbalances add no noise, and log-scaled for the network.
    """
    clean_total, toxic_total = counts.sum(axis=-1, keepdims=True) + 1
    normalizer = (clean_total + toxic_total) / (
        clean_total + _MARKER_LIFT * toxic_total
    )
    logit = (
        _MARKER_PRIOR_LOGIT
        + counts[0] * np.log(normalizer)
        + counts[1] * np.log(_MARKER_LIFT * normalizer)
    )
    return np.log1p(np.logaddexp(0, logit))


def _hash_words(tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([chunk.hashes() for chunk in tokenized.slices()]), np.arange(
        tokenized.distinct + 1
    )


def _hash_ngrams(tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit n-gram hashes of all distinct words, and each word's offsets into them."""

    def hash_chunk(chunk: TokenizedTexts) -> np.ndarray:
        ngram_hashes = [
            hashes
            for size, (_, hashes) in enumerate(chunk.grams(max(_NGRAM_LENGTHS)), 1)
            if size in _NGRAM_LENGTHS
        ]
        return np.column_stack(ngram_hashes).ravel().astype(np.uint32)

    return np.concatenate(
        [*map(hash_chunk, tokenized.slices())]
    ), tokenized.word_bounds * len(_NGRAM_LENGTHS)


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(group_ids, column) for column in values.T])
