"""Byte-pair encoding (BPE) and decoding using the vocabulary from a ``tokenizers`` file.

The library is used only to normalise and pre-tokenize uncached words, so that its Unicode tables apply.
Merging (``merges.py``) and decoding are vectorised over whole batches. No shuffle is required.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import ragged
from tillbook.llm.documents import with_struct_fields
from tillbook.llm.merges import MergeTable
from tillbook.llm.vocabulary import TokenizerFile, WordCache, library_tokenizer
from tillbook.llm.workers import make_arrow_udf

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_FIRST_FREE_CODE_POINT = ord(max(_CHAR_TO_BYTE)) + 1


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each text into ``ids`` without adding special tokens. Null and empty texts yield no tokens.

    Special token strings in a text are encoded as those tokens, matching the library. Duplicate rows get the same ids.
    Texts are not truncated, empty input gives empty output, and output columns overwrite those of the same name.
    """
    file = TokenizerFile(docs.sparkSession, tokenizer_file)
    encode_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: file.load(BpeCodec).encode(texts), "array<int>"
    )
    return docs.withColumn("ids", encode_udf(F.make_valid_utf8("text")))


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens. Null and unknown ids are skipped."""
    file = TokenizerFile(df.sparkSession, tokenizer_file)
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda ids: file.load(BpeCodec).decode(ids), "string"
    )
    return df.withColumn("decoded", decode_udf(F.array_compact("ids")))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""
    file = TokenizerFile(docs.sparkSession, tokenizer_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        codec = file.load(BpeCodec)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    schema = "struct<ids: array<int>, decoded: string>"
    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, round_trip, schema)(
            F.make_valid_utf8("text")
        ),
    )


class BpeCodec:
    """Byte-level BPE encoder and decoder with an optional end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        _validate_tokenizer_settings(settings)
        model = settings["model"]
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        specials = {token["content"]: token["id"] for token in settings["added_tokens"]}

        tokenizer = library_tokenizer(
            json.dumps(settings | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        # Represent each special token by a placeholder character outside the byte alphabet so it is never merged.
        self._stand_ins = {
            content: chr(_FIRST_FREE_CODE_POINT + i)
            for i, content in enumerate(specials)
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted(specials, key=len, reverse=True))) or '(?!)'})"
        )
        self._inner_id = np.array(
            [0] * _FIRST_FREE_CODE_POINT + list(specials.values()), np.int32
        )
        self._last_id = self._inner_id.copy()
        for char in _CHAR_TO_BYTE:
            self._inner_id[ord(char)] = vocabulary[char]
            self._last_id[ord(char)] = vocabulary[char + word_suffix]

        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = np.array(
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in pairs
            ]
        )
        self._merges = MergeTable(rules, longest_token=max(map(len, vocabulary)))
        self._cache = WordCache(self._encode_words)

        self._restores_bytes = settings["decoder"] is not None
        to_bytes = _token_bytes if self._restores_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocabulary | specials).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Concatenate token bytes, or join tokens with spaces if no decoder is configured, matching the library."""
        ids, offsets = ragged.flatten_lists(sequences)
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        if tokens.null_count:
            offsets = ragged.lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        if not self._restores_bytes:
            return pc.binary_join(ragged.to_list_array(tokens, offsets), b" ").cast(
                pa.string()
            )
        joined = pc.binary_join(ragged.to_list_array(tokens, offsets), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        pieces, word_offsets = [], [0]
        for word in words:
            for part in self._special.split(word):
                if part in self._stand_ins:
                    pieces.append(self._stand_ins[part])
                else:
                    pieces += [piece for piece, _ in self._split(self._normalise(part))]
            word_offsets.append(len(pieces))

        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        offsets = ragged.lengths_to_offsets(list(map(len, pieces)))
        symbols = self._inner_id[code_points]
        symbols[offsets[1:] - 1] = self._last_id[code_points[offsets[1:] - 1]]
        tokens, offsets = self._merges.apply(symbols, offsets)
        return ragged.to_list_array(tokens, offsets[word_offsets])


def _token_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "a vocabulary that is not byte-level": '"ByteLevel"'
        not in json.dumps(settings["pre_tokenizer"]),
        "a decoder that is not byte-level": settings["decoder"]
        and settings["decoder"]["type"] != "ByteLevel",
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
        **{
            f"added tokens with {option}": any(
                token[option] for token in settings["added_tokens"]
            )
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        },
    }
    if found := [feature for feature, used in unsupported.items() if used]:
        raise ValueError(f"unsupported in a tokenizer file: {', '.join(found)}")
