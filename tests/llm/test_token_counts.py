"""Test that chunked token counts match the counts from encoding each text in full."""

import random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tillbook.llm.token_counts import count_tokens


def assert_token_counts_match_reference(docs, file, **options):
    tokenizer = Tokenizer.from_file(file)
    rows = collect_sorted_by_id(count_tokens(docs, file, **options))
    assert len(rows) == docs.count()
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(row.text or "")) for row in rows
    ]


def test_counts_match_at_arbitrary_chunk_boundaries(spark, byte_file):
    rng = random.Random(1)
    fragments = [
        *"   \n\n.1é😀漢 '",
        "'ll",
        "'re",
        "<|endoftext|>",
        "word",
        "aaaa",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    assert_token_counts_match_reference(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        byte_file,
        chunk_chars=37,
        overlap=24,
    )


def test_overlap_expands_to_cover_unsplittable_runs(spark, byte_file):
    runs = ["a" * 3001, " " * 999, "=" * 700, "7" * 555, "漢字" * 400]
    texts = [
        *runs,
        *(f"{generate_text(1, 700)} {run} {generate_text(2, 700)}" for run in runs),
    ]
    assert_token_counts_match_reference(
        documents(spark, texts), byte_file, chunk_chars=101, overlap=1
    )


def test_long_texts_and_duplicate_rows_with_default_chunk_size(spark, byte_file):
    docs = documents(spark, [generate_text(1, 100_000), generate_text(2, 10), None])
    assert_token_counts_match_reference(docs.union(docs), byte_file)


def test_rejects_oversized_overlap_and_normalising_tokenizer(
    spark, byte_file, word_file
):
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(documents(spark, []), byte_file, chunk_chars=10, overlap=11)
    with pytest.raises(ValueError, match="normalises"):
        count_tokens(documents(spark, []), word_file)
