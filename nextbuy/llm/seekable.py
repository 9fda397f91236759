"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table and optional metadata are stored as skippable frames, so any Zstandard tool can decompress the whole file.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and struct layouts from the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_ENTRY_FORMAT = "<III"


class CorruptFileError(OSError):
    """Raised when a file is not in the seekable format or a frame fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


class FrameWriter:
    """Appends frames to a stream, keeping only their seek table entries in memory."""

    def __init__(self, stream: pa.NativeFile, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY_FORMAT, len(frame), len(content), _checksum(content)
        )

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as one frame."""
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the ``metadata`` frame, which has its own checksum, followed by the seek table."""
        self._append(
            _build_skippable_frame(
                _METADATA_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(metadata),
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER_FORMAT,
            len(self._entries) // struct.calcsize(_ENTRY_FORMAT),
            _CHECKSUM_FLAG,
            _FOOTER_MAGIC,
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )


class FrameReader:
    """Provides random access to the frames of a file finalized by ``FrameWriter``.

    ``sizes`` holds the decompressed frame sizes and ``note`` holds the file's metadata.
    """

    _BYTES_AT_ONCE = 4 << 20

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._tail(footer_size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError(f"{name} doesn't end in a seek table.")
        seek_table = self._tail(
            num_frames * struct.calcsize(_ENTRY_FORMAT) + footer_size
        )[:-footer_size]
        compressed_sizes, sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(num_frames, 3).astype(np.int64).T
        )
        self._offsets = [0, *np.cumsum(compressed_sizes).tolist()]
        self.sizes = sizes[:-1]
        self.note = self._decompress(
            self._stored(num_frames - 1, num_frames)[
                struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :
            ]
        )

    def _tail(self, size: int) -> bytes:
        if size > self._file.size():
            raise CorruptFileError(f"{self._name} is too short for its seek table.")
        return self._file.read_at(size, self._file.size() - size)

    def _stored(self, start: int, end: int) -> memoryview:
        return memoryview(
            self._file.read_at(
                self._offsets[end] - self._offsets[start], self._offsets[start]
            )
        )

    def _decompress(self, frame: memoryview) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"{self._name} has a damaged frame: {error}"
            ) from error

    def read(self, indices: np.ndarray) -> list[bytes]:
        """Decompress and verify the frames at the ascending ``indices``. Adjacent frames are fetched in one request."""
        contents = []
        for run in filter(
            len, np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1)
        ):
            compressed = self._stored(run[0], run[-1] + 1)
            base_offset = self._offsets[run[0]]
            for index in run.tolist():
                content = self._decompress(
                    compressed[
                        self._offsets[index]
                        - base_offset : self._offsets[index + 1]
                        - base_offset
                    ]
                )
                if (
                    len(content) != self.sizes[index]
                    or _checksum(content) != self._checksums[index]
                ):
                    raise CorruptFileError(
                        f"Frame {index} of {self._name} doesn't match its checksum."
                    )
                contents.append(content)
        return contents

    def portions(self, indices: np.ndarray) -> list[np.ndarray]:
        """Split frame indices into batches of a few decompressed megabytes, to pass to ``read`` one at a time."""
        batch_ids = np.cumsum(self.sizes[indices]) // self._BYTES_AT_ONCE
        return list(
            filter(len, np.split(indices, np.flatnonzero(np.diff(batch_ids)) + 1))
        )
