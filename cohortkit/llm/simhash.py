"""64-bit SimHash fingerprints of sliding windows, and an index that finds every fingerprint within a Hamming radius."""

from collections.abc import Iterator

import numpy as np

from cohortkit.llm.ragged import Ragged, sizes_to_offsets

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_CANDIDATE_BATCH_SIZE = 2**20
_CACHED_COUNTS = 2**11


class SlidingSimHash:
    """SimHash over sliding windows of a sequence of feature hashes, with features weighted by frequency.

    A fingerprint bit is set if the majority of the window's features have it set. Prefix sums are kept for all 64
    bits, so each window costs one subtraction regardless of its size.
    """

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._counter, copy=False)
        )
        # Sum several counters at once as one 64-bit integer. Carries between them cancel out on subtraction.
        packed = bits.view(np.uint64)
        self._running = np.zeros((len(hashes) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._running[1:])
        self._thinned: dict[tuple[int, int], np.ndarray] = {}

    def fingerprints(self, window_size: int, stride: int = 1) -> np.ndarray:
        """Return the fingerprint of each window of ``window_size`` features, advancing by ``stride``."""
        end_sums = self._counts_at(window_size, stride)
        start_sums = self._counts_at(0, stride)[: len(end_sums)]
        fingerprints = np.empty(len(end_sums), np.uint64)
        for start in range(0, len(end_sums), _CACHED_COUNTS):
            chunk = slice(start, start + _CACHED_COUNTS)
            counts = (end_sums[chunk] - start_sums[chunk]).view(self._counter)
            fingerprints[chunk] = np.packbits(counts > window_size // 2).view(np.uint64)
        return fingerprints

    def _counts_at(self, start: int, stride: int) -> np.ndarray:
        """Return every ``stride``-th row of prefix sums, from a cached contiguous copy shared across window sizes."""
        n_skipped, phase = divmod(start, stride)
        if (phase, stride) not in self._thinned:
            self._thinned[phase, stride] = np.ascontiguousarray(
                self._running[phase::stride]
            )
        return self._thinned[phase, stride][n_skipped:]


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    A total of ``radius + 1`` bits is split into per-block quotas. Two fingerprints that differ by at least the quota in
    every block are outside the radius, so indexing each fingerprint under all block values at a distance below the
    quota guarantees no false negatives. The four lookup tables are concatenated and searched in a single pass.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        postings, counts = [], []
        for block, quota in enumerate(_allocate_block_quotas(radius)):
            flip_masks = values[np.bitwise_count(values) < quota]
            keys = (
                _split_fingerprints(fingerprints)[block, :, None] ^ flip_masks
            ).ravel()
            postings.append(
                (np.argsort(keys, kind="stable") // max(len(flip_masks), 1)).astype(
                    np.int32
                )
            )
            counts.append(np.bincount(keys, minlength=_BLOCK_VALUES))
        sizes = np.concatenate(counts)
        self._table = Ragged(
            np.concatenate(postings), sizes_to_offsets(sizes).astype(np.int32)
        )
        self._is_used = sizes > 0
        self._hits_at_once = _CANDIDATE_BATCH_SIZE // max(sizes.max(), 1) + 1

    @staticmethod
    def entries_per_fingerprint(radius: int) -> int:
        """Return the number of index entries stored for each fingerprint."""
        weights = np.bitwise_count(np.arange(_BLOCK_VALUES))
        return sum(
            np.count_nonzero(weights < quota)
            for quota in _allocate_block_quotas(radius)
        )

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield every (query index, fingerprint index) pair within the radius. Pairs may be repeated."""
        keys = _split_fingerprints(queries).astype(np.intp, order="C")
        keys += np.arange(_BLOCKS)[:, None] * _BLOCK_VALUES
        all_hits = np.flatnonzero(self._is_used.take(keys))
        for start in range(0, len(all_hits), self._hits_at_once):
            hits = all_hits[start : start + self._hits_at_once]
            candidates = self._table.take(keys.take(hits))
            query_ids = (hits % len(queries)).repeat(candidates.sizes)
            is_match = (
                np.bitwise_count(
                    queries.take(query_ids) ^ self._fingerprints.take(candidates.values)
                )
                <= self._radius
            )
            yield from zip(
                query_ids[is_match].tolist(), candidates.values[is_match].tolist()
            )


def _allocate_block_quotas(radius: int) -> list[int]:
    return [(radius + _BLOCKS - block) // _BLOCKS for block in range(_BLOCKS)]


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Split fingerprints into 16-bit blocks, with one row per block and one column per fingerprint."""
    return np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, _BLOCKS).T
