"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard reader can also
decompress the file sequentially.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and binary layouts defined by the format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int):
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if self._pending and len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._pending)
        self._pending += record
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._sink.write(_TABLE_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
        self._pending.clear()


class SeekableReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        table_end = source.size() - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, table_end)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("The file does not end in a plain Zstandard seek table")
        table = source.read_at(
            num_frames * _ENTRY.size, table_end - num_frames * _ENTRY.size
        )
        self._starts = [0, *accumulate(size for size, _ in _ENTRY.iter_unpack(table))]

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start, end = self._starts[index : index + 2]
        return zstandard.decompress(self._source.read_at(end - start, start))
