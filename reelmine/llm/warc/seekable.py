"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes. It is stored in a skippable frame, so any Zstandard decoder
can still decompress the whole file.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and little-endian struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Appends frames to a stream. `finish` must be called after the last frame."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Write `content` as an independently compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames using range requests. Raises an error if the file is corrupt."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        footer_start = max(file.size() - footer_size, 0)
        footer = file.read_at(footer_size, footer_start).ljust(footer_size, b"\0")
        n_frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC or descriptor:
            raise ValueError("the file doesn't end with a plain seek table")
        table_size = n_frames * struct.calcsize(_ENTRY)
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(table_size, footer_start - table_size)
        )
        self._starts = list(accumulate((size for size, _ in entries), initial=0))

    def frame(self, frame_index: int) -> bytes:
        """Read and decompress one frame, verifying its checksum."""
        start, end = self._starts[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
