"""CRC-32C of many byte strings at once.

A CRC is linear, so the words of a string can be combined in pairs, pairs of pairs and so on,
each level shifting the left half past the right one by table lookups. All strings of a batch
take part in the same array operations.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# The Castagnoli polynomial, lowest power first.
POLYNOMIAL = 0x82F63B78
BLOCK_LEVELS = 8
ONES = np.uint32(0xFFFFFFFF)


def _shift(tables: tuple[np.ndarray, np.ndarray], values: np.ndarray) -> np.ndarray:
    return tables[0][values & np.uint32(0xFFFF)] ^ tables[1][values >> np.uint32(16)]


@cache
def _shifts() -> list[tuple[np.ndarray, np.ndarray]]:
    """Tables that move a register past 1, 2, 4, ... words of zeros."""
    low = np.arange(1 << 16, dtype=np.uint32)
    tables = []
    for half in (low, low << np.uint32(16)):
        for _ in range(32):
            half = (half >> np.uint32(1)) ^ np.where(half & np.uint32(1), np.uint32(POLYNOMIAL),
                                                     np.uint32(0))
        tables.append(half)
    out = [(tables[0], tables[1])]
    for _ in range(BLOCK_LEVELS):
        out.append(tuple(_shift(out[-1], half) for half in out[-1]))
    return out


def crc32c(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """CRC-32C of ``data[bounds[i]:bounds[i + 1]]`` for every i; ``data`` holds bytes.

    Each span must have at least four bytes.
    """
    sizes, block = np.diff(bounds), 4 << BLOCK_LEVELS
    blocks = -(-sizes // block)
    ends = np.cumsum(blocks) * block
    # Zeros before a string leave an empty register as it is, so strings end on a block border.
    padded = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    first = ends - sizes
    for to, start, end in zip(first.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        padded[to:to + end - start] = data[start:end]
    for k in range(4):
        padded[first + k] ^= 0xFF
    values = padded.view("<u4")
    shifts = _shifts()
    for level in range(BLOCK_LEVELS):
        values = _shift(shifts[level], values[0::2]) ^ values[1::2]
    at, left = np.cumsum(blocks) - blocks, blocks.copy()
    out = np.zeros(len(sizes), np.uint32)
    live = np.arange(len(sizes))
    while len(live):
        out[live] = _shift(shifts[BLOCK_LEVELS], out[live]) ^ values[at[live]]
        at[live] += 1
        left[live] -= 1
        live = live[left[live] > 0]
    return _shift(shifts[0], out) ^ ONES


def masked(crc: np.ndarray) -> np.ndarray:
    """Rotated by 15 bits plus a constant, so that a checksum of stored checksums stays useful."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
