"""Read and write token files in the Zstandard seekable format, which any ``zstd`` can decompress.

File layout (all integers are little-endian)::

    one Zstandard frame per document: its token ids, 2 or 4 bytes each
    directory (skippable frame): bytes per token id (1 byte), then one entry per document
    seek table (skippable frame): one entry per preceding frame, then the footer
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tallyreel.llm.tokens import ID_TYPE

# Magic numbers of the format. Zstandard reserves 0x184D2A50 to 0x184D2A5F for skippable frames.
_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("stored_bytes", "<u4"), ("plain_bytes", "<u4"), ("checksum", "<u4")]
)
_DIRECTORY_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated, has the wrong format or fails a checksum."""


class FrameWriter:
    """Write documents to a stream incrementally, then append the directory and seek table."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int):
        self._stream = stream
        self._stored_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(self._stored_type).tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += token_ids.size

    def finish(self) -> None:
        entries = [(doc_id or 0, doc_id is not None) for doc_id in self.doc_ids]
        directory = (
            bytes([self._stored_type.itemsize])
            + np.array(entries, _DIRECTORY_ENTRY_DTYPE).tobytes()
        )
        self._write_frame(_build_skippable_frame(_DIRECTORY_MAGIC, directory), b"")
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        seek_table = np.array(self._frames, _SEEK_ENTRY_DTYPE).tobytes()
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class FrameReader:
    """Load the seek table and directory from the end of a file, then read frames on demand."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, size))
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not n_frames:
            raise CorruptTokenFile(
                "The file does not end in a seek table with checksums."
            )
        table_start = size - _FOOTER.size - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._read(table_start, size - _FOOTER.size), _SEEK_ENTRY_DTYPE
        )
        self._offsets = [
            0,
            *np.cumsum(self._frames["stored_bytes"], dtype=np.int64).tolist(),
        ]
        if self._offsets[-1] != table_start - _SKIPPABLE_HEADER.size:
            raise CorruptTokenFile(
                "The frames of the seek table do not add up to the file."
            )

        directory = self._read(*self._offsets[-2:])[_SKIPPABLE_HEADER.size :]
        self._stored_type = np.dtype(f"<u{directory[0]}")
        entries = np.frombuffer(directory, _DIRECTORY_ENTRY_DTYPE, offset=1).tolist()
        self.doc_ids = [doc_id if has_id else None for doc_id, has_id in entries]
        n_tokens = (
            self._frames["plain_bytes"].astype(np.int64) // self._stored_type.itemsize
        )
        self.starts: list[int] = (np.cumsum(n_tokens) - n_tokens).tolist()

    def ids(self, frame_index: int) -> np.ndarray:
        """Return the token ids of the document at ``frame_index``, verifying their checksum."""
        try:
            uncompressed = self._decompressor.decompress(
                self._read(*self._offsets[frame_index : frame_index + 2])
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"Frame {frame_index} cannot be decompressed."
            ) from error
        if _checksum(uncompressed) != self._frames["checksum"][frame_index]:
            raise CorruptTokenFile(f"Frame {frame_index} fails its checksum.")
        return np.frombuffer(uncompressed, self._stored_type).astype(ID_TYPE)

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFile("The file is too short.")
        self._stream.seek(start)
        return self._stream.read(end - start)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
