"""Token file block format. Each block holds whole documents and can be decoded independently.

All numbers are little-endian, and sizes in parentheses are bytes per value::

    header      "GLTK", CRC-32 of the frequency table, corpus offset of the first token,
                document, lane and word counts, CRC-32 of the token ids as 32-bit integers
    documents   document ids (8), null flags for those ids (1), token counts (4)
    checkpoint  rANS lane states (8)
    stream      rANS-encoded words (4)
    trailer     CRC-32 of all the above
"""

from __future__ import annotations

import io
import struct
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from greenlane.llm.rans import CorruptDataError, FrequencyTable

_MAGIC = b"GLTK"
_HEADER = struct.Struct("<4sIQIIII")
_TRAILER = struct.Struct("<I")


@dataclass(frozen=True)
class TokenBlock:
    """Consecutive documents whose concatenated token ``ids`` begin at corpus offset ``start``."""

    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self, frequency_table: FrequencyTable) -> bytes:
        """Compress and serialise the block."""
        states, words = frequency_table.encode(self.ids)
        counts = len(self.lengths), len(states), len(words)
        ids_checksum = zlib.crc32(self.ids.astype("<u4"))
        arrays = (
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.lengths.astype("<u4"),
            states,
            words,
        )
        header = _HEADER.pack(
            _MAGIC, frequency_table.checksum, self.start, *counts, ids_checksum
        )
        body = b"".join([header, *(array.tobytes() for array in arrays)])
        return body + _TRAILER.pack(zlib.crc32(body))

    @classmethod
    def from_bytes(cls, content: bytes, frequency_table: FrequencyTable) -> TokenBlock:
        """Decode a block, or raise ``CorruptDataError`` if any of its checksums fails."""
        body = content[: -_TRAILER.size]
        trailer = content[-_TRAILER.size :]
        if not body.startswith(_MAGIC) or trailer != _TRAILER.pack(zlib.crc32(body)):
            raise CorruptDataError("a block does not match its checksum")
        stream = io.BytesIO(body)
        header = _HEADER.unpack(stream.read(_HEADER.size))
        _, table_checksum, start, n_documents, n_lanes, n_words, ids_checksum = header
        if table_checksum != frequency_table.checksum:
            raise CorruptDataError("a block was written with another frequency table")

        def read(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(stream.read(count * np.dtype(dtype).itemsize), dtype)

        doc_ids = pa.array(read(n_documents, "<i8"), mask=read(n_documents, "?"))
        lengths = read(n_documents, "<u4").astype(np.int64)
        ids = frequency_table.decode(
            read(n_lanes, "<u8"), read(n_words, "<u4"), int(lengths.sum())
        )
        if zlib.crc32(ids) != ids_checksum:
            raise CorruptDataError("decoded ids do not match their checksum")
        return cls(start, doc_ids, lengths, ids)
