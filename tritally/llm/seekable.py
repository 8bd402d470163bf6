"""A token id file format with random access to individual documents.

It follows the Zstandard seekable format, so ``zstd -d`` decompresses it to the raw stream of ids:

- one independent frame per document, holding its token ids as little-endian unsigned integers;
- a skippable frame with the token id width in bytes, followed by the id of each document;
- a skippable frame with the seek table: each frame's compressed size, uncompressed size and the
  low 32 bits of the XXH64 of its content, followed by a footer with the number of frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tritally.llm.arrays import lengths_to_offsets

# Magic numbers and flags of the Zstandard seekable format.
_DOCUMENT_LIST_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_FRAME_DTYPE = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptTokenFile(ValueError):
    """Raised when a file is truncated or does not match its seek table."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to a stream, keeping only per-document metadata in memory."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int) -> None:
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(self._id_type).tobytes()
        self._append(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document list and the seek table."""
        documents = np.array(
            [(id_ or 0, id_ is None) for id_ in self.doc_ids], _DOCUMENT_DTYPE
        )
        doc_list = bytes([self._id_type.itemsize]) + documents.tobytes()
        payload = zstandard.ZstdCompressor(write_checksum=True).compress(doc_list)
        self._append(
            _SKIPPABLE_HEADER.pack(_DOCUMENT_LIST_MAGIC, len(payload)) + payload, b""
        )
        seek_table = np.array(self._frames, _FRAME_DTYPE).tobytes()
        seek_table += _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _SKIPPABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Loads the seek table and document list from the end of a file, then reads frames on demand.

    ``doc_ids`` is masked where an id is null. ``token_offsets`` holds the number of tokens that
    precede each document in the file.
    """

    def __init__(self, stream: BinaryIO, size: int) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, size))
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptTokenFile("the file does not end with a seek table")
        table_start = size - _FOOTER.size - n_frames * _FRAME_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._read(table_start, size - _FOOTER.size), _FRAME_DTYPE
        )
        self._starts = lengths_to_offsets(self._frames["compressed"]).tolist()
        if self._starts[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptTokenFile("the frames do not add up to the size of the file")

        payload = self._read(
            self._starts[-2] + _SKIPPABLE_HEADER.size, self._starts[-1]
        )
        doc_list = self._decompress(payload)
        self._id_type = np.dtype(f"<u{doc_list[0]}")
        documents = np.frombuffer(doc_list, _DOCUMENT_DTYPE, offset=1)
        self.doc_ids = np.ma.masked_array(
            documents["doc_id"], documents["is_null"], copy=True
        )
        self.token_offsets = lengths_to_offsets(
            self._frames["plain"][:-1] // self._id_type.itemsize
        )

    def read(self, first: int, stop: int) -> np.ndarray:
        """Read the token ids of the documents at positions ``[first, stop)`` in one request."""
        base_offset = self._starts[first]
        data = memoryview(self._read(base_offset, self._starts[stop]))
        contents = []
        for frame in range(first, stop):
            start, end = self._starts[frame : frame + 2]
            contents.append(
                self._decompress(data[start - base_offset : end - base_offset])
            )
            if _checksum(contents[-1]) != self._frames["checksum"][frame]:
                raise CorruptTokenFile(f"frame {frame} fails its checksum")
        return np.frombuffer(b"".join(contents), self._id_type)

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFile("the file is too short for its seek table")
        self._stream.seek(start)
        return self._stream.read(end - start)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"a frame cannot be decompressed: {error}"
            ) from error
