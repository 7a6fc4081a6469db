"""Shard file format: fixed-width, bit-packed token ids in independently readable blocks.

All numbers are little-endian::

    header   8 bytes "SHELFTK1", uint32 bits per id, uint32 ids per block
    blocks   ids, least significant bit first, padded to a multiple of 8 ids; uint32 CRC-32
    offsets  uint64 file offset of each block, plus the end offset of the last block
    trailer  uint64 number of ids
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAGIC = b"SHELFTK1"
_HEADER, _HEADER_BYTES = "<8sII", 16
_TRAILER, _TRAILER_BYTES = "<Q", 8
_CHECKSUM_BYTES = 4

# A group of eight ids is byte-aligned at any bit width.
_IDS_PER_GROUP = 8
BLOCK_IDS = 4_096


def bits_needed(max_id: int) -> int:
    """Return the minimum bit width for ids from 0 to ``max_id`` inclusive."""
    return max(max_id.bit_length(), 1)


def _lanes(groups: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield each slot's index, a view of its 64-bit word across all groups, and its bit shift."""
    for slot in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(slot * bits, 8)
        yield slot, groups[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], shift


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack each id into ``bits`` bits, zero-padding the last group of eight."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 2**bits:
        raise ValueError(f"Ids from {ids.min()} to {ids.max()} do not fit {bits} bits.")
    grouped_ids = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(
        -1, _IDS_PER_GROUP
    )
    groups = np.zeros((len(grouped_ids), bits + 8), np.uint8)
    for slot, lane, shift in _lanes(groups, bits):
        lane |= grouped_ids[:, slot].astype(np.uint64) << shift
    return groups[:, :bits].tobytes()


def unpack_ids(packed: bytes, bits: int) -> np.ndarray:
    """Unpack ids written by :func:`pack_ids`, including the last group's zero padding."""
    groups = np.pad(np.frombuffer(packed, np.uint8).reshape(-1, bits), ((0, 0), (0, 8)))
    grouped_ids = np.empty((len(groups), _IDS_PER_GROUP), np.int32)
    for slot, lane, shift in _lanes(groups, bits):
        grouped_ids[:, slot] = (lane >> shift) & (2**bits - 1)
    return grouped_ids.ravel()


def _checksum(block: bytes) -> bytes:
    return zlib.crc32(block).to_bytes(_CHECKSUM_BYTES, "little")


class ShardWriter:
    """Streaming shard writer that buffers less than one block of ids."""

    def __init__(self, stream: pa.NativeFile, bits: int) -> None:
        self._stream, self._bits = stream, bits
        self._waiting = np.zeros(0, np.int32)
        self._n_ids = 0
        self._offsets = [stream.write(struct.pack(_HEADER, _MAGIC, bits, BLOCK_IDS))]

    def append(self, ids: np.ndarray) -> int:
        """Append ids and return their start position in the shard."""
        position = self._n_ids + len(self._waiting)
        ids = np.concatenate([self._waiting, ids])
        aligned_length = len(ids) - len(ids) % BLOCK_IDS
        self._write_blocks(ids[:aligned_length])
        self._waiting = ids[aligned_length:].copy()
        return position

    def finish(self) -> None:
        """Write the last block, offsets and trailer. The shard is unreadable without them."""
        self._write_blocks(self._waiting)
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(struct.pack(_TRAILER, self._n_ids))

    def _write_blocks(self, ids: np.ndarray) -> None:
        packed = pack_ids(ids, self._bits)
        block_bytes = BLOCK_IDS * self._bits // 8
        for start in range(0, len(packed), block_bytes):
            block = packed[start : start + block_bytes]
            bytes_written = self._stream.write(block + _checksum(block))
            self._offsets.append(self._offsets[-1] + bytes_written)
        self._n_ids += len(ids)


class ShardReader:
    """Random-access shard reader, usable from a training loop without Spark."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - _TRAILER_BYTES
        if trailer_offset < _HEADER_BYTES:
            raise ValueError("Not a finished token shard.")
        magic, self.bits, self._block_ids = struct.unpack(
            _HEADER, file.read_at(_HEADER_BYTES, 0)
        )
        [self.n_ids] = struct.unpack(
            _TRAILER, file.read_at(_TRAILER_BYTES, trailer_offset)
        )
        if magic != _MAGIC or self.n_ids * self.bits > 8 * trailer_offset:
            raise ValueError("Not a finished token shard.")
        self._offsets_at = trailer_offset - 8 * (self._blocks_up_to(self.n_ids) + 1)

    def _blocks_up_to(self, position: int) -> int:
        return -(-position // self._block_ids)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids at positions ``[start, stop)``, fetching only the required blocks."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"Ids {start} to {stop} are not among the shard's {self.n_ids}."
            )
        first_block, n_skipped = divmod(start, self._block_ids)
        n_blocks = self._blocks_up_to(stop) - first_block
        raw_offsets = self._file.read_at(
            8 * (n_blocks + 1), self._offsets_at + 8 * first_block
        )
        offsets = np.frombuffer(raw_offsets, "<u8").tolist()
        data = memoryview(self._file.read_at(offsets[-1] - offsets[0], offsets[0]))
        blocks = []
        for i in range(n_blocks):
            raw_block = data[offsets[i] - offsets[0] : offsets[i + 1] - offsets[0]]
            block = raw_block[:-_CHECKSUM_BYTES]
            checksum = raw_block[-_CHECKSUM_BYTES:]
            if _checksum(block) != checksum:
                raise ValueError(
                    f"Block {first_block + i} of the token shard is damaged."
                )
            blocks.append(block)
        return unpack_ids(b"".join(blocks), self.bits)[
            n_skipped : n_skipped + stop - start
        ]
