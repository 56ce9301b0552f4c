"""The Zstandard seekable format: independent frames followed by a skippable frame with a seek table of their sizes.

Any Zstandard tool can decompress the whole file, and the seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from foliolake.llm.arrays import lengths_to_offsets

# Magic numbers for the skippable frame and the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
# Footer layout: frame count, descriptor byte, magic number.
_FOOTER_FORMAT = "<IBI"
_HAS_CHECKSUMS = 0x80


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes`` before compression. Records never span frames."""

    def __init__(self, frame_bytes: int, level: int = 3) -> None:
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open = bytearray()
        self._closed = bytearray()
        self._sizes: list[tuple[int, int]] = []

    @property
    def n_bytes(self) -> int:
        """The compressed size of the frames flushed so far."""
        return len(self._closed)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        position = len(self._sizes), len(self._open)
        self._open += record
        if len(self._open) >= self._frame_bytes:
            self._close_frame()
        return position

    def finish(self) -> bytes:
        """Flush any buffered records and return the complete file, including the seek table."""
        if self._open:
            self._close_frame()
        seek_table = np.array(self._sizes, "<u4").tobytes() + struct.pack(
            _FOOTER_FORMAT, len(self._sizes), 0, _SEEKABLE_MAGIC
        )
        return b"".join(
            [
                self._closed,
                struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open)
        self._sizes.append((len(frame), len(self._open)))
        self._closed += frame
        self._open = bytearray()


class SeekableReader:
    """Loads the seek table on construction and reads frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        footer_start = file.size() - footer_bytes
        self.n_frames, descriptor, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(footer_bytes, footer_start)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table")
        n_fields = 3 if descriptor & _HAS_CHECKSUMS else 2
        table_bytes = 4 * n_fields * self.n_frames
        seek_table = np.frombuffer(
            file.read_at(table_bytes, footer_start - table_bytes), "<u4"
        ).reshape(-1, n_fields)
        self._file = file
        self._starts = lengths_to_offsets(seek_table[:, 0]).tolist()
        self._sizes = seek_table[:, 1].tolist()

    def frame(self, frame_index: int) -> bytes:
        start, end = self._starts[frame_index : frame_index + 2]
        compressed = self._file.read_at(end - start, start)
        return zstandard.ZstdDecompressor().decompress(
            compressed, max_output_size=self._sizes[frame_index]
        )
