"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The table is stored in a skippable frame, so any Zstandard reader can decompress the whole file.
"""

import os
import struct
from collections.abc import Sequence
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct formats for the seek table's frame header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_CHECKSUM_FLAG = 0x80


class CorruptArchiveError(ValueError):
    """Raised when a file is not a valid archive."""


def build_seek_table(frame_sizes: Sequence[tuple[int, int]]) -> bytes:
    """Serialize the seek table for frames with the given (compressed, decompressed) sizes."""
    table = b"".join(struct.pack(_ENTRY, *entry) for entry in frame_sizes)
    table += struct.pack(_FOOTER, len(frame_sizes), 0, _SEEKABLE_MAGIC)
    return struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table


class SeekableReader:
    """Random-access reader for the frames of an open seekable Zstandard file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        footer_offset = file.seek(0, os.SEEK_END) - footer_size
        self.frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, footer_size)
        )
        if magic != _SEEKABLE_MAGIC:
            raise CorruptArchiveError("the file does not end in a seek table")
        entry_size = struct.calcsize(_ENTRY) + 4 * bool(flags & _CHECKSUM_FLAG)
        table = self._read(
            footer_offset - self.frames * entry_size, self.frames * entry_size
        )
        sizes = (
            struct.unpack_from(_ENTRY, table, offset)[0]
            for offset in range(0, len(table), entry_size)
        )
        self._bounds = list(accumulate(sizes, initial=0))

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start, end = self._bounds[index : index + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptArchiveError("the file is too short for its seek table")
        self._file.seek(offset)
        return self._file.read(size)
