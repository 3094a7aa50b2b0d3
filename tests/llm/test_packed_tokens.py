"""Test that bit-packed token files round-trip at every bit width and support random access."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, documents, generate_text
from tillbook.llm.packed_tokens import read_tokens, write_tokens
from tillbook.llm.token_file import (
    TokenFileReader,
    TokenFileWriter,
    get_bit_width,
    pack,
    unpack,
)


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [
        get_bit_width(vocab_size) for vocab_size in (1, 2, 3, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 17]
    assert pack(np.array([1, 7, 5]), 3) == bytes([0b01_111_001, 0b1])
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 32))
def test_pack_round_trips_at_every_bit_width(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 100), 2**bits - 1)
    packed = pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert list(unpack(packed, bits, 0, 101)) == list(ids) and list(
        unpack(packed, bits, 37, 40)
    ) == list(ids[37:40])


def test_reads_ranges_across_block_boundaries():
    ids = np.random.default_rng(1).integers(0, 2**17, 200_000)
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, 17)
    writer.append(pa.array([5, None]), pa.array([ids[:70_001], ids[:0]]))
    writer.append(pa.array([-9]), pa.array([ids[70_001:]]))
    assert writer.finish() == (3, 200_000) and stream.tell() < 200_000 * 17 / 8 + 200

    reader = TokenFileReader(stream)
    assert reader.doc_ids.to_pylist() == [5, None, -9] and list(reader.offsets) == [
        0,
        70_001,
        70_001,
        200_000,
    ]
    for start, stop in [
        (0, 200_000),
        (65_535, 65_537),
        (70_000, 70_002),
        (65_536, 65_536),
        (200_000, 200_000),
    ]:
        assert list(reader.read(start, stop)) == list(ids[start:stop])
    with pytest.raises(IndexError):
        reader.read(0, 200_001)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(io.BytesIO(stream.getvalue()[:-1]))


def test_writes_corpus_in_id_order_across_multiple_files(
    spark, word_file, tmp_path, large_run
):
    rows = [
        (i - 3, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)])
    ]
    rows += [(99, "twice", None), (99, "twice", None), (None, "last", None)]
    write_tokens(
        make_df(spark, rows[::-1], SCHEMA), f"{tmp_path}/my tokens", word_file, end_id=2
    )
    assert len(list(tmp_path.glob("my tokens/*.tok"))) > 1

    tokenizer = Tokenizer.from_file(word_file)
    ids = [[*tokenizer.encode(text or "").ids, 2] for _, text, _ in rows]
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in ids]
    expected = zip(
        (row[0] for row in rows), accumulate(map(len, ids), initial=0), ids, checksums
    )
    assert read_tokens(spark, f"{tmp_path}/my tokens").orderBy(
        "start"
    ).collect() == list(expected)


def test_write_fails_if_output_directory_exists(spark, word_file, tmp_path):
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ["text"]), str(tmp_path), word_file, end_id=2)
