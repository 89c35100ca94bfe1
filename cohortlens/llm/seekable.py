"""Read and write the seekable Zstandard format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool can read the file
as a single stream.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
# Header: magic number and size of the skippable frame. Entry: compressed and uncompressed size of a
# data frame. Footer: frame count, a flag byte and the magic number that ends the file.
TABLE_HEADER = "<II"
TABLE_ENTRY = "<II"
TABLE_FOOTER = "<IBI"
ENTRY_BYTES = struct.calcsize(TABLE_ENTRY)
FOOTER_BYTES = struct.calcsize(TABLE_FOOTER)
CHECKSUM_FLAG = 0x80
CHECKSUM_BYTES = 4


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in that frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._frame)
        self._frame += record
        return location

    def finish(self) -> None:
        self._end_frame()
        footer = struct.pack(TABLE_FOOTER, len(self._entries), 0, SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._sink.write(
            struct.pack(TABLE_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._sink.write(compressed)
            self._entries.append(
                struct.pack(TABLE_ENTRY, len(compressed), len(self._frame))
            )
            self._frame = bytearray()


class FrameReader:
    """Loads the seek table once, then reads individual frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.size() - FOOTER_BYTES
        footer = source.read_at(FOOTER_BYTES, max(footer_offset, 0)).ljust(FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(TABLE_FOOTER, footer)
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table; it may be cut off")
        stride = ENTRY_BYTES + (CHECKSUM_BYTES if flags & CHECKSUM_FLAG else 0)
        seek_table = source.read_at(
            n_frames * stride, footer_offset - n_frames * stride
        )
        sizes = (
            struct.unpack_from(TABLE_ENTRY, seek_table, i * stride)[0]
            for i in range(n_frames)
        )
        self._starts = list(accumulate(sizes, initial=0))

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._source.read_at(end - start, start))
