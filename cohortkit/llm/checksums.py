"""Vectorized CRC-32C for batches of messages. Python's ``zlib.crc32`` uses a different polynomial.

A CRC is linear: the state for the concatenation of A and B is the state for A advanced over ``len(B)`` zeros, XOR the
state for B alone. This allows a tree reduction across all messages at once: words are combined in groups of 16, then
those results in groups of 16, until one value per message remains.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from cohortkit.llm.ragged import sizes_to_offsets, concat_ranges

# The bit-reversed Castagnoli polynomial, and the masking constant that record files add to a rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
_ALL_ONES = 0xFFFFFFFF
_GROUP_SIZE = 16


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message."""
    # Leading zeros leave a zero state unchanged, so messages can be left-padded to word and group boundaries.
    aligned = [
        bytes(-len(message) % 4) + _compute_init_word() + message
        for message in messages
    ]
    states = np.frombuffer(b"".join(aligned), "<u4")
    sizes = np.fromiter(map(len, aligned), np.int64) // 4
    level = 0
    while len(states) > len(messages):
        n_groups = -(-sizes // _GROUP_SIZE)
        grouped = np.zeros(_GROUP_SIZE * n_groups.sum(), np.uint32)
        grouped[
            concat_ranges(_GROUP_SIZE * sizes_to_offsets(n_groups)[1:] - sizes, sizes)
        ] = states
        states = grouped[::_GROUP_SIZE]
        for offset in range(1, _GROUP_SIZE):
            states = _advance(states, level) ^ grouped[offset::_GROUP_SIZE]
        sizes, level = n_groups, level + 1
    return _advance(states, 0) ^ _ALL_ONES


def masked_crc32c(messages: Sequence[bytes]) -> list[int]:
    """Compute masked (rotated and offset) checksums, which stay reliable for data with embedded checksums."""
    checksums = crc32c(messages)
    return ((checksums >> 15 | checksums << 17) + _MASK_DELTA).tolist()


def _advance(states: np.ndarray, level: int) -> np.ndarray:
    """Advance the CRC states over ``_GROUP_SIZE ** level`` zero words."""
    low_table, high_table = _build_advance_tables(level)
    return low_table.take(states & 0xFFFF) ^ high_table.take(states >> 16)


@cache
def _build_advance_tables(level: int) -> np.ndarray:
    half_words = np.arange(2**16, dtype=np.uint32)
    states = np.stack([half_words, half_words << 16])
    for _ in range(_GROUP_SIZE if level else 32):
        states = (
            _advance(states, level - 1)
            if level
            else (states >> 1) ^ ((states & 1) * _POLYNOMIAL)
        )
    return states


@cache
def _compute_init_word() -> bytes:
    """Compute the prefix word that turns a zero state into the initial CRC value (all ones)."""
    state = _ALL_ONES
    for _ in range(32):
        state = (state ^ _POLYNOMIAL) << 1 | 1 if state >> 31 else state << 1
    return state.to_bytes(4, "little")
