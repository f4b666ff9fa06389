"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block stores 128 values as offsets from the block minimum. Its sections are contiguous, with no padding:

    header       base uint32, width uint8, number of exceptions uint8, bytes per exception's high part uint8
    low bits     ``width`` bit planes of 16 bytes; plane b holds bit b of all 128 offsets
    exceptions   for each offset that overflows ``width`` bits: its position uint8 and its remaining high bits

All integers are little-endian. Encoding is vectorised across blocks, which form the rows of a padded matrix.
"""

import math

import numpy as np

from footfall.llm.ragged import concat_ranges

BLOCK_SIZE = 128

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])


def pack_blocks(
    values: np.ndarray, percentile: float = 0.9
) -> tuple[bytes, np.ndarray]:
    """Encode ``values`` and return the packed bytes and the size of each block.

    The last block is padded with its last value. Each block uses the smallest bit width that fits the fraction
    ``percentile`` of its offsets.
    """
    if not 0 < percentile <= 1:
        raise ValueError(f"percentile must be above 0 and at most 1, got {percentile}")
    if not len(values):
        return b"", np.empty(0, np.int64)
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    header["base"] = blocks.min(axis=1)
    offsets = blocks - header["base"][:, None]
    sorted_offsets = np.sort(offsets, axis=1)
    header["width"] = width = _bit_length(
        sorted_offsets[:, math.ceil(percentile * BLOCK_SIZE) - 1]
    )
    header["high_bytes"] = (_bit_length(sorted_offsets[:, -1]) - width + 7) // 8

    high_bits = offsets >> width[:, None]
    block_idx, positions = np.nonzero(high_bits)
    header["exceptions"] = counts = np.bincount(block_idx, minlength=len(blocks))
    exceptions = np.zeros((len(blocks), counts.max()), _EXCEPTION_DTYPE)
    exceptions[block_idx, concat_ranges(0, counts)] = np.rec.fromarrays(
        [positions, high_bits[block_idx, positions]], _EXCEPTION_DTYPE
    )

    byte_planes = [
        (offsets >> shift).astype(np.uint8) for shift in range(0, width.max(), 8)
    ]
    bit_planes = [
        np.packbits(byte_planes[bit // 8] & 1 << bit % 8).reshape(-1, _PLANE_BYTES)
        for bit in range(width.max())
    ]
    padded = np.hstack(
        [header[:, None].view(np.uint8), *bit_planes, exceptions.view(np.uint8)]
    )
    used_mask = _used_bytes_mask(header)
    return padded[used_mask].tobytes(), used_mask.sum(axis=1)


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks that begin at ``starts``. The blocks must span all of ``data``."""
    if not len(starts):
        return np.empty(0, np.uint32)
    data = np.frombuffer(data, np.uint8)
    header = (
        data[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    used_mask = _used_bytes_mask(header)
    padded = np.zeros(used_mask.shape, np.uint8)
    padded[used_mask] = data

    max_width = int(header["width"].max())
    _, *bit_planes, exceptions = np.split(
        padded, _HEADER_DTYPE.itemsize + _PLANE_BYTES * np.arange(max_width + 1), axis=1
    )
    offsets = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for shift in range(0, max_width, 8):
        byte_plane = sum(
            np.unpackbits(plane.ravel()) * (1 << bit)
            for bit, plane in enumerate(bit_planes[shift : shift + 8])
        )
        offsets |= byte_plane.reshape(-1, BLOCK_SIZE).astype(np.uint32) << shift

    exceptions = np.ascontiguousarray(exceptions).view(_EXCEPTION_DTYPE)
    block_idx, exception_idx = np.nonzero(exceptions["high"])
    patches = exceptions[block_idx, exception_idx]
    offsets[block_idx, patches["place"]] |= (
        patches["high"] << header["width"][block_idx]
    )
    return (offsets + header["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)


def _used_bytes_mask(header: np.ndarray) -> np.ndarray:
    """Return a mask of the non-padding bytes in the padded block matrix."""
    plane_mask = np.arange(header["width"].max()) < header["width"][:, None]
    has_exception = (
        np.arange(header["exceptions"].max()) < header["exceptions"][:, None]
    )
    is_byte_used = np.arange(_EXCEPTION_DTYPE.itemsize) <= header["high_bytes"][:, None]
    exception_mask = (has_exception[:, :, None] & is_byte_used[:, None, :]).reshape(
        len(header), -1
    )
    return np.hstack(
        [
            np.ones((len(header), _HEADER_DTYPE.itemsize), bool),
            plane_mask.repeat(_PLANE_BYTES, axis=1),
            exception_mask,
        ]
    )
