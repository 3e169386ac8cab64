"""Tokenize batches of texts into arrays of words and character n-grams, the input to the trained models.

Words are dictionary-encoded, so character-level features are computed once per distinct word in the batch.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import regex

_TEXTS_PER_BATCH = 64
_WORDS_PER_BATCH = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_CONTEXT = np.uint64(1 << 62)
_WORD_START = np.uint64(1 << 63)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as token IDs that index a vocabulary of distinct words.

    Text i is `tokens[text_bounds[i] : text_bounds[i + 1]]`. Vocabulary word j is
    `characters[word_bounds[j] : word_bounds[j + 1]]`, a zero-terminated sequence of lowercase code points.
    """

    tokens: np.ndarray
    text_bounds: np.ndarray
    characters: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[str], alphabet: str) -> Self:
        """Tokenize `texts` into maximal runs of characters matching the regex character class `alphabet`."""
        batches = [
            _encode_words(texts[i : i + _TEXTS_PER_BATCH], alphabet)
            for i in range(0, len(texts), _TEXTS_PER_BATCH)
        ]
        text_bounds = np.cumsum(
            np.concatenate([[0], *(word_counts for _, word_counts in batches)])
        )
        if text_bounds[-1] == 0:
            return cls(
                np.empty(0, np.int32),
                text_bounds,
                np.empty(0, np.uint32),
                text_bounds[:1],
            )
        encoded = (
            pa.chunked_array(words for words, _ in batches)
            .dictionary_encode()
            .combine_chunks()
        )
        characters = np.frombuffer(encoded.dictionary.buffers()[2], np.uint32)
        word_bounds = np.append(0, np.flatnonzero(characters == 0) + 1)
        return cls(encoded.indices.to_numpy(), text_bounds, characters, word_bounds)

    @property
    def distinct(self) -> int:
        return len(self.word_bounds) - 1

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of words as parallel arrays of text index, token ID and count, sorted by text."""
        pairs, counts = np.unique(
            segment_ids(self.text_bounds) << 32 | self.tokens, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def grams(self, max_order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the context and n-gram hashes at each character, for n from 1 to `max_order`.

        The context is the n - 1 preceding characters, and the n-gram adds the current one. N-grams do not
        extend past the start of their word, which counts as a character.
        """
        context_hashes = np.full(len(self.characters), _NO_CONTEXT)
        for _ in range(max_order):
            ngram_hashes = _mix_hash_bits(context_hashes + self.characters)
            yield context_hashes, ngram_hashes
            context_hashes = np.roll(ngram_hashes, 1)
            context_hashes[self.word_bounds[:-1]] = _WORD_START

    def slices(self) -> Iterator[Self]:
        """Yield the vocabulary in batches, without tokens, to limit the memory used by per-character operations."""
        for start in range(0, max(self.distinct, 1), _WORDS_PER_BATCH):
            bounds = self.word_bounds[start : start + _WORDS_PER_BATCH + 1]
            characters = self.characters[bounds[0] : bounds[-1]]
            yield type(self)(
                self.tokens[:0], self.text_bounds[:1], characters, bounds - bounds[0]
            )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        char_offsets = (
            np.arange(len(self.characters))
            - self.word_bounds[segment_ids(self.word_bounds)]
        )
        char_hashes = _mix_hash_bits(
            _mix_hash_bits(
                char_offsets.astype(np.uint64) << np.uint64(32) | self.characters
            )
        )
        return np.add.reduceat(char_hashes, self.word_bounds[:-1])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the boundaries of consecutive segments."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def _encode_words(texts: Sequence[str], alphabet: str) -> tuple[pa.Array, np.ndarray]:
    """Return all words as zero-terminated lowercase code points, and the word count of each text."""
    utf32_bytes = "\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    code_points = _case_folding_table(alphabet)[np.frombuffer(utf32_bytes, np.uint32)]
    is_word_char = code_points != 0
    is_terminator = np.roll(is_word_char, 1) & ~is_word_char
    characters = code_points[is_word_char | is_terminator]
    offsets = np.append(0, np.flatnonzero(characters == 0) + 1) * characters.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(characters)]
    text_bounds = np.searchsorted(
        np.flatnonzero(is_terminator),
        np.cumsum([0, *(len(text) + 1 for text in texts)]),
    )
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers), np.diff(
        text_bounds
    )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


@cache
def _case_folding_table(alphabet: str) -> np.ndarray:
    """Build a lookup table that maps code points in `alphabet` to lowercase and all others to zero."""
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_characters), np.uint32)
    for match in regex.finditer(f"{alphabet}+", all_characters):
        table[match.start() : match.end()] = [
            ord(character.lower()[0]) for character in match[0]
        ]
    return table
