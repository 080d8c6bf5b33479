"""Shard file format: a stream of token ids with random access.

    chunks | chunk index | footer

A *chunk* holds ``chunk_ids`` ids; the last chunk in a file may hold fewer. Each chunk is transposed
into byte or bit planes (the first byte or bit of every id, then the second, and so on), and each
plane is compressed as one Zstandard frame. The *chunk index* stores the CRC-32 of each chunk's ids
and the size of each frame, as 32-bit integers. The *footer* describes the layout. All integers are
little-endian.
"""

import os
import struct
import zlib
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

from scoreloom.llm.batches import lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
# Footer fields: id_bits, plane_bits, chunk_ids, id count, magic bytes (format name and version).
_FOOTER_FORMAT = "<BBIQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"IDPLANE1"


@dataclass(frozen=True)
class BitPlaneLayout:
    """Layout of ``id_bits``-bit ids in byte planes (``plane_bits=8``) or bit planes (``1``)."""

    id_bits: int
    plane_bits: int = 8
    chunk_ids: int = 1 << 16

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
            or self.chunk_ids < 1
        ):
            raise ValueError(f"impossible layout: {self}")

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        if int(ids.max()) >> self.id_bits:
            raise ValueError(f"the id {ids.max()} needs more than {self.id_bits} bits")
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def from_planes(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        ids = np.zeros(n_ids, TOKEN_ID_DTYPE)
        for shift, plane in zip(self.shifts, planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=n_ids)
            ids |= values.astype(TOKEN_ID_DTYPE) << shift
        return ids


class ShardWriter:
    """Appends token ids to a stream, buffering less than one chunk between writes."""

    def __init__(
        self, stream: BinaryIO, layout: BitPlaneLayout, compression_level: int = 3
    ) -> None:
        self.n_ids = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(compression_level)
        self._waiting = np.zeros(0, TOKEN_ID_DTYPE)
        self._index: list[list[int]] = []

    def write(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids.astype(TOKEN_ID_DTYPE)])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the last chunk and write the index and footer. The file is unreadable until then."""
        if len(self._waiting):
            self._write_chunk()
        self._stream.write(np.array(self._index, TOKEN_ID_DTYPE).tobytes())
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, *astuple(self._layout), self.n_ids, _MAGIC)
        )

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        frames = [
            self._compressor.compress(plane) for plane in self._layout.to_planes(chunk)
        ]
        self._stream.write(b"".join(frames))
        self._index.append([zlib.crc32(chunk), *map(len, frames)])


class ShardReader:
    """Reads a range of ids, loading only the chunks needed. Corrupt files raise ``ValueError``."""

    def __init__(self, file: BinaryIO) -> None:
        footer_offset = max(file.seek(0, os.SEEK_END) - _FOOTER_BYTES, 0)
        self._file = file
        footer = self._bytes(footer_offset, _FOOTER_BYTES)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("this is not a complete shard of token ids")
        *layout_fields, self.n_ids, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self.layout = BitPlaneLayout(*layout_fields)
        index_shape = -(-self.n_ids // self.layout.chunk_ids), 1 + len(
            self.layout.shifts
        )
        index_size = index_shape[0] * index_shape[1] * TOKEN_ID_DTYPE.itemsize
        self._index = np.frombuffer(
            self._bytes(footer_offset - index_size, index_size), TOKEN_ID_DTYPE
        ).reshape(index_shape)
        self._offsets = lengths_to_offsets(self._index[:, 1:].sum(axis=1)).tolist()
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest = -1, np.zeros(0, TOKEN_ID_DTYPE)

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.n_ids:
            raise ValueError(
                f"{count} ids from {start} on lie outside a shard of {self.n_ids}"
            )
        ids, n_read = np.empty(count, TOKEN_ID_DTYPE), 0
        while n_read < count:
            chunk_idx, offset = divmod(start + n_read, self.layout.chunk_ids)
            chunk_slice = self._chunk(chunk_idx)[offset : offset + count - n_read]
            ids[n_read : n_read + len(chunk_slice)] = chunk_slice
            n_read += len(chunk_slice)
        return ids

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        if self._latest[0] != chunk_idx:
            self._latest = chunk_idx, self._load(chunk_idx)
        return self._latest[1]

    def _load(self, chunk_idx: int) -> np.ndarray:
        checksum, *frame_sizes = self._index[chunk_idx].tolist()
        compressed = self._bytes(self._offsets[chunk_idx], sum(frame_sizes))
        frames = [
            compressed[start:end]
            for start, end in pairwise(lengths_to_offsets(frame_sizes))
        ]
        n_ids = min(
            self.layout.chunk_ids, self.n_ids - chunk_idx * self.layout.chunk_ids
        )
        try:
            ids = self.layout.from_planes(
                list(map(self._decompressor.decompress, frames)), n_ids
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"chunk {chunk_idx} is damaged") from error
        if zlib.crc32(ids) != checksum:
            raise ValueError(f"chunk {chunk_idx} is damaged")
        return ids

    def _bytes(self, start: int, count: int) -> bytes:
        self._file.seek(start)
        return self._file.read(count)
