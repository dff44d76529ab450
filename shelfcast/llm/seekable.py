"""Read and write a single token file in the Zstandard seekable format.

A file contains one independent frame per document, then a skippable frame with the document ids,
then the seek table: each frame's compressed size, uncompressed size and checksum. Any Zstandard
tool can decompress it to the raw token ids, as little-endian unsigned integers.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from shelfcast.llm.arrays import lengths_to_offsets

# Magic numbers for the seek table frame, its footer, and the directory's skippable frame.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
DIRECTORY_MAGIC = 0x184D2A50
_CHECKSUM_FLAG = 0x80

_FRAME_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER_FORMAT, magic, len(payload)) + payload


class TokenFileWriter:
    """Append documents to a stream. The file is not readable until ``finish`` is called."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def append(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        frame = self._compress(uncompressed)
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document directory and the seek table."""
        documents = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _DOCUMENT_DTYPE
        )
        payload = bytes([self._id_bytes]) + documents.tobytes()
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(payload)
        directory = _build_skippable_frame(DIRECTORY_MAGIC, compressed)
        entries = np.array(
            [*self._entries, (len(directory), 0, _checksum(b""))], _SEEK_ENTRY_DTYPE
        )
        footer = struct.pack(_FOOTER_FORMAT, len(entries), _CHECKSUM_FLAG, FOOTER_MAGIC)
        self._stream.write(
            directory
            + _build_skippable_frame(SEEK_TABLE_MAGIC, entries.tobytes() + footer)
        )


class TokenFileReader:
    """Load a file's seek table and directory eagerly, and read document frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._read_seek_table()
        self._frame_offsets = lengths_to_offsets(self._entries["stored"]).tolist()
        directory = self._frame(len(self._entries) - 1)
        payload = self._unpack(directory[struct.calcsize(_FRAME_HEADER_FORMAT) :])
        self._id_bytes = payload[0]
        documents = np.frombuffer(payload, _DOCUMENT_DTYPE, offset=1)
        self.doc_ids = pa.array(
            documents["id"].copy(), mask=documents["is_null"].copy()
        )
        self.token_offsets = lengths_to_offsets(
            self._entries["plain"][:-1] // self._id_bytes
        )

    def _read_seek_table(self) -> np.ndarray:
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = self._file.size() - footer_size
        footer = (
            self._file.read_at(footer_size, footer_offset)
            if footer_offset > 0
            else bytes(footer_size)
        )
        num_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        table_size = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            FOOTER_MAGIC,
        ) or not 0 < table_size <= footer_offset:
            raise CorruptTokenFile("the file does not end with a seek table")
        entries = np.frombuffer(
            self._file.read_at(table_size, footer_offset - table_size),
            _SEEK_ENTRY_DTYPE,
        )
        if (
            entries["stored"].sum() + struct.calcsize(_FRAME_HEADER_FORMAT) + table_size
            != footer_offset
        ):
            raise CorruptTokenFile("the seek table does not match the file's size")
        return entries

    def _frame(self, index: int) -> bytes:
        start, end = self._frame_offsets[index : index + 2]
        return self._file.read_at(end - start, start)

    def _unpack(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"a frame cannot be decompressed: {error}"
            ) from error

    def read(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` after verifying its checksum."""
        uncompressed = self._unpack(self._frame(index))
        if _checksum(uncompressed) != self._entries["checksum"][index]:
            raise CorruptTokenFile(f"frame {index} does not match its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")
