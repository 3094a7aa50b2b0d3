"""A random-access file format for bit-packed token ids, readable without Spark.

All numbers are little-endian. The file layout is:

- data blocks: up to 65,536 ids of ``bits`` bits each, least significant bit first, padded to a byte boundary;
- block byte offsets, then block token offsets (int64, each with a trailing end offset);
- document token offsets (int64, with a trailing end offset);
- document ids (int64), then their null mask (one byte each);
- the footer: block and document counts (int64), ``bits`` (int32) and the magic bytes ``TOK1``.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tillbook.llm import ragged

_IDS_PER_BLOCK = 2**16
_FOOTER = struct.Struct("<qqi4s")
_MAGIC = b"TOK1"


def get_bit_width(vocab_size: int) -> int:
    """Return the minimum number of bits needed to store any id below ``vocab_size``."""
    if not 0 < vocab_size <= 2**31:
        raise ValueError("a vocabulary has from 1 to 2**31 ids")
    return max(1, (vocab_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the token ids at positions ``[start, stop)`` of a block."""
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    words = ragged.sliding_uint64(np.frombuffer(packed, np.uint8))[
        bit_offsets >> 3
    ].view(np.int64)
    return (words >> (bit_offsets & 7) & (2**bits - 1)).astype(np.int32)


class TokenFileWriter:
    """Appends documents to a stream, keeping only the index in memory."""

    def __init__(self, stream: BinaryIO, bits: int):
        self._stream, self._bits = stream, bits
        self._block_bytes = []
        self._block_ids = []
        self._lengths = []
        self._doc_ids = []

    def append(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        flat_ids, offsets = ragged.flatten_lists(token_ids)
        for start in range(0, len(flat_ids), _IDS_PER_BLOCK):
            block = flat_ids[start : start + _IDS_PER_BLOCK]
            self._block_bytes.append(self._stream.write(pack(block, self._bits)))
            self._block_ids.append(len(block))
        self._lengths.append(pa.array(np.diff(offsets)))
        self._doc_ids.append(doc_ids)

    def finish(self) -> tuple[int, int]:
        """Write the index and footer, and return the document and token counts."""
        lengths = pa.chunked_array(self._lengths, pa.int64()).to_numpy()
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        for sizes in (self._block_bytes, self._block_ids, lengths):
            self._stream.write(ragged.lengths_to_offsets(sizes).astype("<i8").tobytes())
        self._stream.write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
        self._stream.write(doc_ids.is_null().to_numpy().tobytes())
        self._stream.write(
            _FOOTER.pack(len(self._block_ids), len(doc_ids), self._bits, _MAGIC)
        )
        return len(doc_ids), sum(self._block_ids)


class TokenFileReader:
    """Reads any range of ids from a seekable stream. Document ``i`` is ``read(offsets[i], offsets[i + 1])``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        index_end = stream.seek(0, 2) - _FOOTER.size
        footer = self._bytes(max(0, index_end), _FOOTER.size)
        if index_end < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, self.bits, _ = _FOOTER.unpack(footer)

        section_ends = np.cumsum(
            [n_blocks + 1, n_blocks + 1, n_documents + 1, n_documents]
        )
        index_bytes = 8 * int(section_ends[-1]) + n_documents
        index = self._bytes(index_end - index_bytes, index_bytes)
        sections = np.split(
            np.frombuffer(index, "<i8", section_ends[-1]), section_ends[:-1]
        )
        self._block_offsets, self._block_starts, self.offsets, doc_ids = sections
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool)[8 * section_ends[-1] :]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, fetching only the blocks that contain them."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the file has no ids {start} to {stop}")
        block_starts = self._block_starts
        parts = [np.zeros(0, np.int32)]
        for block in range(
            np.searchsorted(block_starts, start, "right") - 1,
            np.searchsorted(block_starts, stop),
        ):
            (offset, end_offset), (block_start, block_end) = (
                self._block_offsets[block : block + 2],
                block_starts[block : block + 2],
            )
            packed = self._bytes(offset, end_offset - offset)
            parts.append(
                unpack(
                    packed,
                    self.bits,
                    max(start, block_start) - block_start,
                    min(stop, block_end) - block_start,
                )
            )
        return np.concatenate(parts)

    def _bytes(self, offset: int, length: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(length)
