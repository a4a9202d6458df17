"""Vectorised patched frame-of-reference (PFOR) encoding of token ids.

A block stores 128 ids as deltas from their minimum. The deltas are bit-packed at the width needed for a given
percentile, and the high bits of wider values are stored in an exception list. The byte layout of a block is:

* the header: the minimum (4 bytes), the bit width, the number of exceptions, and the bytes of high bits per exception;
* ``width`` bit planes of 16 bytes, least significant first;
* each exception's position in the block (1 byte);
* each exception's high bits.

All numbers are little-endian. Encoding and decoding both use a matrix with one row per block, in which every section
is padded to its maximum size; a mask selects the bytes that each block actually uses.
"""

from __future__ import annotations

import math

import numpy as np

from headworks.llm.tokens import ID_TYPE

BLOCK_IDS = 128
HEADER = np.dtype(
    [
        ("minimum", ID_TYPE),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("high_bytes", "u1"),
    ]
)
_PLANE_BYTES = BLOCK_IDS // 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _prefix_mask(counts: np.ndarray, n_cols: int | None = None) -> np.ndarray:
    """Return a mask that selects the first ``counts[i]`` elements of row ``i``."""
    return np.arange(counts.max() if n_cols is None else n_cols) < counts[:, None]


def _layout(headers: np.ndarray) -> list[np.ndarray]:
    """Return a mask for each of the four sections, marking the bytes that each block uses."""
    exception_mask = _prefix_mask(headers["n_exceptions"])
    high_bytes = (
        exception_mask[:, :, None]
        & _prefix_mask(headers["high_bytes"], ID_TYPE.itemsize)[:, None, :]
    )
    planes = np.repeat(_prefix_mask(headers["width"]), _PLANE_BYTES, axis=1)
    return [
        np.ones((len(headers), HEADER.itemsize), bool),
        planes,
        exception_mask,
        high_bytes.reshape(len(headers), -1),
    ]


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more blocks and return the bytes and block sizes. A partial block is padded with its last id."""
    blocks = np.pad(ids, (0, -len(ids) % BLOCK_IDS), "edge").reshape(-1, BLOCK_IDS)
    headers = np.zeros(len(blocks), HEADER)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    rank = max(math.ceil(percentile / 100 * BLOCK_IDS) - 1, 0)
    headers["width"] = _bit_length(np.sort(deltas, axis=1)[:, rank])

    high_bits = deltas >> headers["width"][:, None]
    exceptions = np.flatnonzero(high_bits != 0)
    headers["n_exceptions"] = np.bincount(
        exceptions // BLOCK_IDS, minlength=len(blocks)
    )
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    layout = _layout(headers)
    exception_mask = layout[2]
    positions = np.zeros(exception_mask.shape, np.uint8)
    patches = np.zeros(exception_mask.shape, ID_TYPE)
    positions[exception_mask], patches[exception_mask] = (
        exceptions % BLOCK_IDS,
        high_bits.ravel()[exceptions],
    )
    bits = range(headers["width"].max())
    planes = [
        np.packbits((deltas & (1 << bit)) != 0, bitorder="little").reshape(
            -1, _PLANE_BYTES
        )
        for bit in bits
    ]
    matrix = np.hstack(
        [headers[:, None].view(np.uint8), *planes, positions, patches.view(np.uint8)]
    )
    byte_mask = np.hstack(layout)
    return matrix[byte_mask], np.count_nonzero(byte_mask, axis=1)


def decode_blocks(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode token ids from the contiguous blocks that make up ``data``, given each block's byte offset."""
    headers = (
        data[block_starts[:, None] + np.arange(HEADER.itemsize)].view(HEADER).ravel()
    )
    layout = _layout(headers)
    byte_mask = np.hstack(layout)
    matrix = np.zeros(byte_mask.shape, np.uint8)
    matrix[byte_mask] = data
    _, planes, positions, patches = np.hsplit(
        matrix, np.cumsum([section.shape[1] for section in layout[:-1]])
    )

    deltas = np.zeros(len(headers) * BLOCK_IDS, ID_TYPE)
    for first_byte in reversed(range(0, planes.shape[1], _PLANE_BYTES)):
        deltas <<= 1
        deltas |= np.unpackbits(
            planes[:, first_byte : first_byte + _PLANE_BYTES], bitorder="little"
        )
    exception_mask = layout[2]
    block = np.nonzero(exception_mask)[0]
    deltas[block * BLOCK_IDS + positions[exception_mask]] |= (
        patches.copy().view(ID_TYPE)[exception_mask] << headers["width"][block]
    )
    return deltas + np.repeat(headers["minimum"], BLOCK_IDS)
