"""Tests for batched BPE merges, the word cache and decoding, using the tokenizers library as the reference."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tillbook.llm import bpe
from tillbook.llm.merges import MergeTable
from tillbook.llm.vocabulary import TokenizerFile, WordCache, library_encoder

EDGE_CASE_FRAGMENTS = [
    *"  \n\ta's1.  \u0085́Σ\x01\x02\x1c",
    "'ll",
    "<|endoftext|>",
    "the",
    "aa",
]
edge_case_texts = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
)


@pytest.fixture(scope="module", params=["word_file", "byte_file"])
def coders(request):
    tokenizer_json = Path(request.getfixturevalue(request.param)).read_text(
        encoding="utf-8"
    )
    return (
        Tokenizer.from_str(tokenizer_json),
        bpe.BpeCodec(tokenizer_json),
        library_encoder(tokenizer_json),
    )


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300)
@given(st.lists(st.none() | edge_case_texts))
def test_encode_matches_reference_tokenizer(coders, texts):
    reference, *encoders = coders
    for encoder in encoders:
        assert encoder.encode(
            pa.array(texts, pa.string())
        ).to_pylist() == reference_token_ids(reference, texts)


def test_encode_matches_reference_tokenizer_for_very_long_words(coders):
    reference, codec, _ = coders
    rng = random.Random(1)
    alphabets = ("a", "ah", "aaaaaab", "-=!.", "etaoinshrdlu", "漢é")
    texts = ["".join(rng.choices(alphabet, k=50_000)) for alphabet in alphabets]
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        reference, texts
    )


@settings(max_examples=100)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(49_000, 51_000))))
def test_decode_matches_reference_tokenizer(coders, rows):
    reference, codec, _ = coders
    decoded = codec.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in rows
    ]


def test_merges_apply_in_rank_order_within_word_boundaries():
    table = MergeTable(
        np.array([(1, 2, 3), (0, 1, 4), (0, 0, 5), (0, 3, 6)]), longest_token=3
    )
    tokens, offsets = table.apply(
        np.array([0, 1, 2, 0, 0, 0, 1]), np.array([0, 3, 3, 6, 7])
    )
    assert (list(tokens), list(offsets)) == ([6, 5, 0, 1], [0, 1, 1, 3, 4])


def test_cache_eviction_retains_reused_words():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words], pa.list_(pa.int32()))

    cache = WordCache(encode_as_lengths, max_bytes=500)
    for seed in range(20):
        text = f"often {generate_text(seed, 5)}"
        assert sum(cache.encode(pa.array([text]))[0].as_py()) == len(text)
    cache.encode(pa.array([f"often {generate_text(0, 5)}"]))
    assert cache_misses.count("often") == 1 and cache_misses[-5:] == cache_misses[1:6]


def test_encode_decode_round_trip(spark, byte_file):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    docs = documents(spark, texts)
    rows = collect_sorted_by_id(bpe.encode_and_decode(docs, byte_file))
    assert [row.ids for row in rows] == reference_token_ids(
        Tokenizer.from_file(byte_file), texts
    )
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert (
        collect_sorted_by_id(bpe.decode(bpe.encode(docs, byte_file), byte_file)) == rows
    )


def test_decode_skips_null_and_unknown_ids(spark, word_file):
    ids_df = make_df(
        spark, [(1, None), (2, [0, None, -1, 10**9, 1])], "doc_id long, ids array<int>"
    )
    assert [
        row.decoded for row in collect_sorted_by_id(bpe.decode(ids_df, word_file))
    ] == ["", '! "']


def test_rejects_unsupported_tokenizers(spark, byte_file, tmp_path):
    config = json.loads(Path(byte_file).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(json.dumps(config | {"model": config["model"] | {"dropout": 0.1}}))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="across words"):
        TokenizerFile(spark, tmp_path / "prefixed.json")
