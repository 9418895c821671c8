"""Fixed-width bit packing for ids of up to 32 bits, least significant bit first.

Eight ids occupy exactly `width` bytes, so packing and unpacking use a matrix with one row per group
of eight ids. This allows random access: the group containing id i starts at byte `i // 8 * width`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Pack `ids` into `width` bits each, zero-padded to a byte boundary."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 2**width:
        raise ValueError(f"an id does not fit into {width} bits")
    id_groups = np.pad(ids.astype(np.uint32), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(id_groups), width), np.uint8)
    for id_index, byte_index, shift in _iter_byte_overlaps(width):
        packed[:, byte_index] |= _shift_bits(id_groups[:, id_index], -shift).astype(
            np.uint8
        )
    return packed.tobytes()[: -(-len(ids) * width // 8)]


def unpack_ids(payload: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions `[start, stop)` as little-endian unsigned 32-bit integers."""
    payload_slice = np.frombuffer(payload, np.uint8)[
        start // 8 * width : -(-stop // 8) * width
    ]
    packed = np.pad(payload_slice, (0, -len(payload_slice) % width)).reshape(-1, width)
    id_groups = np.zeros((len(packed), 8), "<u4")
    for id_index, byte_index, shift in _iter_byte_overlaps(width):
        id_groups[:, id_index] |= _shift_bits(
            packed[:, byte_index].astype(np.uint32), shift
        )
    id_groups &= np.uint32(2**width - 1)
    return id_groups.ravel()[start % 8 :][: stop - start]


def _iter_byte_overlaps(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield (id index, byte index, shift) for each byte spanned by each id in a group of eight.

    The shift is the byte's bit offset relative to the start of the id, and may be negative.
    """
    for id_index in range(8):
        for byte_index in range(id_index * width // 8, -(-(id_index + 1) * width // 8)):
            yield id_index, byte_index, 8 * byte_index - id_index * width


def _shift_bits(values: np.ndarray, left_shift: int) -> np.ndarray:
    return values << left_shift if left_shift >= 0 else values >> -left_shift
