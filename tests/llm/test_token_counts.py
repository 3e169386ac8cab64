import base64
import os
from pathlib import Path
from random import Random

import pytest
import tiktoken
from tokenizers import Tokenizer

from stagetrace.llm import token_counts
from stagetrace.llm.queries import VOCABULARY, document_token_counts
from stagetrace.llm.tables import read_table
from stagetrace.llm.token_counts import BPETokenCounter, count_tokens
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, with_extra_columns

FRAGMENTS = [*"aaeinst'  \n\t.!01é語🙂\u0301\u00a0\x1c\x85\0"]
FRAGMENTS += ["the", "'ll", "'S", "ing", "<|endoftext|>", "<|end", "\r\n"]
# Letters and a digit from recent versions of Unicode.
FRAGMENTS += map(chr, (0x1C89, 0xA7CE, 0x323B0, 0x11DE0))


def build_fuzz_texts() -> list[str]:
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    return [
        *texts,
        *filter(None, EDGE_CASE_TEXTS),
        "ab" * 9000,
        " " * 5000 + "x",
        prose(rng, 20_000, "bb"),
    ]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_huggingface_tokenizers(library_count, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_PIECES", 100)
    counter = BPETokenCounter.from_file(VOCABULARY)
    assert [
        text
        for text in build_fuzz_texts()
        if counter.count(text) != library_count(text)
    ] == []


def test_rank_file_counts_match_tiktoken():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test",
        pat_str=token_counts._PRETOKENIZER_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    counter = BPETokenCounter.from_file(path.name, str(path.parent))
    assert [
        text
        for text in build_fuzz_texts()
        if counter.count(text) != len(encoding.encode_ordinary(text))
    ] == []


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        BPETokenCounter({(b"b", b"c"): 0, (b"a", b"b"): 1, (b"c", b"d"): 2}).count(
            "abcd"
        )
        == 3
    )
    assert (
        BPETokenCounter({(b"b", b"c"): 3, (b"a", b"b"): 1, (b"c", b"d"): 2}).count(
            "abcd"
        )
        == 2
    )
    assert BPETokenCounter({(b"a", b"a"): 0, (b"a", b"b"): 1}).count("aaab") == 2


def test_rejects_unsupported_vocabularies():
    for name in ("word_bpe_49k.json", "piece_bpe_32k.model"):
        with pytest.raises(ValueError, match="vocabular"):
            BPETokenCounter.from_file(name)


def test_count_tokens_handles_edge_cases_duplicates_and_empty_input(
    spark, library_count
):
    docs_df = with_extra_columns(documents(spark, EDGE_CASE_TEXTS), "N_TOKENS")
    counter = BPETokenCounter.from_file(VOCABULARY)
    counts_df = count_tokens(docs_df.union(docs_df), counter)
    assert counts_df.columns == [*docs_df.columns[:-1], "n_bytes", "n_tokens"]
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected * 2)
    assert count_tokens(docs_df.limit(0), counter).collect() == []


def test_document_token_counts_match_reference_on_corpus(
    spark, corpus_dir, library_count
):
    docs = read_table(spark, corpus_dir, "documents").collect()
    expected = [
        (row.doc_id, len(row.text.encode()), library_count(row.text)) for row in docs
    ]
    assert_same_rows(
        document_token_counts(spark, corpus_dir),
        [(*row, row[2] > 1024) for row in expected],
    )
