"""Load tokenizer files and encode batches of texts with a word-level cache.

Words repeat so often in a corpus that cache lookups are several times faster than re-encoding.
"""

import hashlib
import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tillbook.llm import ragged

T = TypeVar("T")

_CACHE_BYTES = 48 * 2**20
_NEW_WORD_BYTES = 2**17
_WORDS_PER_SEQUENCE = 256
# This delimiter cannot occur inside a word, because the text would be split before its space.
_WORD_END = "\x01 \x02"

# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_END = np.zeros(256, bool)
_IS_MULTIBYTE_SPACE_END[
    [
        chr(code_point).encode()[-2]
        for code_point in range(0x80, 0x3001)
        if chr(code_point).isspace()
    ]
] = True

_PROBE_TEXT = "One two,  three.\n\n Four's 4 44\t\r\n(five) é   six  "

_instance_cache: dict[Callable, tuple[str, object]] = {}


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TokenizerFile:
    """A Hugging Face ``tokenizers`` file, read on the driver and broadcast to the workers.

    The tokenizer must encode each word, including its leading whitespace, independently.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = library_tokenizer(definition)
        probe = _PROBE_TEXT + " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        per_word_ids = library_encoder(definition).encode(pa.array([probe]))
        if (
            per_word_ids[0].as_py()
            != tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{path} makes tokens that reach across words, which is not supported"
            )
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self._digest = hashlib.sha256(definition.encode()).hexdigest()
        self._definition = spark.sparkContext.broadcast(definition)

    def load(self, factory: Callable[[str], T]) -> T:
        """Call ``factory`` on the file contents. Each worker caches the result for reuse across tasks."""
        if (
            factory not in _instance_cache
            or _instance_cache[factory][0] != self._digest
        ):
            _instance_cache[factory] = self._digest, factory(self._definition.value)
        return _instance_cache[factory][1]


class WordCache:
    """Encodes texts, tokenizing only uncached words. When full, evicts words with no hits since the last eviction."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_bytes: int = _CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._met_again = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        data, offsets = ragged.flatten_bytes(texts)
        word_offsets = _word_offsets(data, offsets)
        words = ragged.to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ragged.to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the smaller side (the batch's words) and probe it with the cached words.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_hit = batch_indices >= 0
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[is_hit]] = np.flatnonzero(is_hit)
        misses = words.filter(cache_indices < 0)
        self._met_again = np.append(
            self._met_again | is_hit, np.zeros(len(misses), bool)
        )
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        chunks = ragged.chunk_slices(ragged.flatten_bytes(misses)[1], _NEW_WORD_BYTES)
        encoded = [
            self._encode_words(misses[chunk].cast(pa.large_string()).to_pylist())
            for chunk in chunks
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = self._words.filter(
                self._met_again
            ), self._ids.filter(self._met_again)
            self._met_again = np.zeros(len(self._words), bool)
        return ids


def library_tokenizer(definition: str) -> Tokenizer:
    """Build a Hugging Face tokenizer with truncation and padding disabled."""
    # Each Spark task has one core, so disable parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def library_encoder(definition: str) -> WordCache:
    """Build a Hugging Face tokenizer wrapped in a word cache."""
    # Per-word call overhead would exceed the encoding cost, so batch words with an added token as the delimiter.
    tokenizer = library_tokenizer(definition)
    tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
    delimiter_id = tokenizer.token_to_id(_WORD_END)

    def encode_words(words: list[str]) -> pa.ListArray:
        flat_ids = []
        for start in range(0, len(words), _WORDS_PER_SEQUENCE):
            sequence = (
                _WORD_END.join(words[start : start + _WORDS_PER_SEQUENCE]) + _WORD_END
            )
            flat_ids += tokenizer.encode_batch_fast(
                [sequence], add_special_tokens=False
            )[0].ids
        ids = np.array(flat_ids, np.int32)
        word_ends = np.flatnonzero(ids == delimiter_id)
        return ragged.to_list_array(
            ids[ids != delimiter_id], np.append(0, word_ends - np.arange(len(words)))
        )

    return WordCache(encode_words)


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word boundaries: between texts, and before ASCII whitespace that definitely follows non-whitespace."""
    is_space = ragged.is_white_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte[_IS_MULTIBYTE_SPACE_END[data[after_multibyte - 2]]]] = (
        False
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
