"""Compute exact token counts for a byte-level BPE vocabulary without generating token ids."""

import base64
import json
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from operator import itemgetter
from pathlib import Path
from typing import Self

import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from stagetrace.llm.workers import apply_text_model

# The pre-tokenization used to train byte-level vocabularies: contractions, letters, digits, symbols and whitespace.
_PRETOKENIZER_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a vocabulary file. The rest map to code points from U+0100 upwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_BATCH_BYTES = 4 << 20
_REMEMBERED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 48


@dataclass
class BPETokenCounter:
    """Byte-level BPE token counter.

    `ranks` maps symbol pairs to merge ranks, applied lowest first. Each `special` string counts as one token.
    `signs` holds Unicode letters and digits too new for the tokenizer libraries, which treat them as punctuation.
    """

    ranks: Mapping[tuple[bytes, bytes], int]
    special: Sequence[str] = ()
    signs: frozenset[str] = frozenset()

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Self:
        """Load a byte-level `.json` vocabulary or `.tiktoken` rank file from `folder` (default: `$TOKENIZER_DIR`)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix == ".json":
            return cls(
                *_read_merges(json.loads(path.read_bytes())),
                _find_unsupported_characters(),
            )
        if path.suffix == ".tiktoken":
            return cls(
                _read_token_ranks(path.read_bytes()), (), _find_unsupported_characters()
            )
        raise ValueError(f"{name} is neither a .json nor a .tiktoken vocabulary.")

    def describe(self, texts: Sequence[str]) -> dict[str, list[int]]:
        return {
            "n_bytes": [len(text.encode()) for text in texts],
            "n_tokens": list(map(self.count, texts)),
        }

    def count(self, text: str) -> int:
        segments = self._special_strings.split(text) if self.special else [text]
        get_count = self._piece_counts.__getitem__
        return (
            len(segments)
            - 1
            + sum(sum(map(get_count, self._pieces(segment))) for segment in segments)
        )

    def count_piece(self, piece: str) -> int:
        """Count the tokens in `piece` as its byte length minus the number of merges, in O(n log n).

        Symbols are stored in a doubly linked list, with adjacent pairs in a heap ordered by rank, then position.
        Heap entries invalidated by an earlier merge are skipped when popped (lazy deletion).
        """
        encoded, get_rank = piece.encode(), self.ranks.get
        num_bytes = len(encoded)
        # The trailing empty symbol is a sentinel for both ends of the list and never merges.
        symbols = [encoded[i : i + 1] for i in range(num_bytes + 1)]
        prev_links = list(range(-1, num_bytes))
        next_links = list(range(1, num_bytes + 2))
        pair_ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
        heap = [(rank, i) for i, rank in pair_ranks if rank is not None]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = b""
            prev_idx = prev_links[left]
            next_idx = next_links[right]
            next_links[left], prev_links[next_idx] = next_idx, left
            num_merges += 1
            if (rank := get_rank((symbols[prev_idx], merged))) is not None:
                heappush(heap, (rank, prev_idx))
            if (rank := get_rank((merged, symbols[next_idx]))) is not None:
                heappush(heap, (rank, left))
        return num_bytes - num_merges

    def _pieces(self, text: str) -> Iterator[str]:
        if text.isascii() or self.signs.isdisjoint(text):
            return map(itemgetter(0), _PRETOKENIZER_PATTERN.finditer(text))
        masked = "".join("!" if char in self.signs else char for char in text)
        return (
            text[match.start() : match.end()]
            for match in _PRETOKENIZER_PATTERN.finditer(masked)
        )

    @cached_property
    def _special_strings(self) -> regex.Pattern:
        return regex.compile(
            "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        )

    @cached_property
    def _piece_counts(self) -> "_PieceCounts":
        return _PieceCounts(self.count_piece)


def count_tokens(docs: DataFrame, counter: BPETokenCounter) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each `text`, without BOS/EOS tokens, truncation or padding.

    Null and empty texts have zero counts. A special token within a text counts as one token. Rows are processed
    independently, so duplicates are preserved and empty input returns an empty result. Other columns pass through,
    including nulls, except that the two output columns overwrite columns of the same name.
    """
    return apply_text_model(docs, counter, "n_bytes long, n_tokens long", _BATCH_BYTES)


class _PieceCounts(dict):
    """Cache of token counts for short pieces, which repeat often. Cleared when full."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self._count = count

    def __missing__(self, piece: str) -> int:
        num_tokens = self._count(piece)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _REMEMBERED_PIECES:
                self.clear()
            self[piece] = num_tokens
        return num_tokens


@cache
def _find_unsupported_characters() -> frozenset[str]:
    """Find letters and digits that `regex` recognises but the older Unicode version in `tokenizers` does not."""
    alphanumeric = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned = (char for char in alphanumeric if unicodedata.category(char) == "Cn")
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return frozenset(char for char in unassigned if len(pre_tokenize(f"!{char}")) == 1)


def _read_merges(config: dict) -> tuple[dict[tuple[bytes, bytes], int], list[str]]:
    model = config["model"]
    pre_tok = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported = [
        config.get("normalizer"),
        pre_tok.get("type") != "ByteLevel"
        or pre_tok.get("add_prefix_space")
        or not pre_tok.get("use_regex", True),
        model.get("type", "BPE") != "BPE",
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "Only plain byte-level byte-pair vocabularies can be counted exactly."
        )
    non_printable = (b for b in range(256) if b not in _PRINTABLE_BYTES)
    char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
        chr(i): b for i, b in enumerate(non_printable, 256)
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {
        tuple(bytes(map(char_to_byte.get, symbol)) for symbol in merge): rank
        for rank, merge in enumerate(merges)
    }
    return ranks, [token["content"] for token in added_tokens]


def _read_token_ranks(content: bytes) -> dict[tuple[bytes, bytes], int]:
    """Derive merge ranks from a tiktoken file: two tokens that concatenate to a third merge at that token's rank."""
    vocab = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in vocab.items()
        for i in range(1, len(token))
    )
    return {
        (left, right): rank
        for left, right, rank in splits
        if left in vocab and right in vocab
    }
