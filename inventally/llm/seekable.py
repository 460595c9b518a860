"""The Zstandard seekable format: independent frames followed by a skippable frame holding a seek table of their sizes.

Any Zstandard reader can decompress the file sequentially. The seek table also allows random access to single frames.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Writes frames to a stream, each with its own checksum."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Append ``content`` as a compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class SeekableReader:
    """Loads a file's seek table and reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = max(stream.seek(0, os.SEEK_END) - _FOOTER.size, 0)
        n_frames, flags, magic = _FOOTER.unpack(
            self._read(footer_start, _FOOTER.size).ljust(_FOOTER.size)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a Zstandard seek table")
        entry_size = _ENTRY.size + (4 if flags & _CHECKSUM_FLAG else 0)
        seek_table = self._read(
            footer_start - n_frames * entry_size, n_frames * entry_size
        )
        self._sizes = [
            _ENTRY.unpack_from(seek_table, index * entry_size)[0]
            for index in range(n_frames)
        ]
        self._starts = [0, *accumulate(self._sizes)]

    def __len__(self) -> int:
        return len(self._sizes)

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        return self._decompressor.decompress(
            self._read(self._starts[index], self._sizes[index])
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
