"""Detect benchmark contamination: corpus passages that are exact or near duplicates of benchmark items.

An item-sized window slides over every document. Its SimHash is looked up in a Hamming index of the items, and each
candidate is verified by the exact weighted Jaccard similarity between the word shingles of the passage and the item.
The best-matching passage around the candidate is used, so it may be shorter or longer than the item. Shingles are
weighted by TF-IDF over the benchmark, which downweights phrases shared by many items.

The window has a stride of four words, and each item is indexed by four consecutive windows from its middle, so exactly
one of them aligns with a duplicate at any offset. Very short items use a stride of one. Window sizes are rounded down
to three significant bits to limit the number of distinct sizes. Verification uses the whole item.

An exact duplicate has the same fingerprint and is always detected. An edited duplicate is detected if its fingerprint
is within Hamming distance ``radius``. Fingerprints use word bigrams for robustness to edits: changing one word affects
two bigrams, but five 5-word shingles. A truncated duplicate shares its window with unrelated words, which increases the
distance. The shingle at an item's weighted midpoint is therefore indexed as an anchor that also generates candidates,
so truncated duplicates are always detected too.

Words are NFKC-normalized, lowercased and stripped of non-alphanumeric characters before comparison.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    explode,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from cohortkit.functions.columns import ColumnOrName
from cohortkit.llm.ragged import Ragged, sizes_to_offsets
from cohortkit.llm.simhash import HammingIndex, SlidingSimHash
from cohortkit.llm.tasks import map_texts, store_step, sanitize_text
from cohortkit.llm.words import Words, ngram_hashes

LEAKS_SCHEMA = "array<struct<item_id bigint, similarity double, first_word bigint, n_words bigint>>"

_FEATURE_WORDS = 2
_STRIDE, _MIN_FEATURES_TO_STRIDE = 4, 12
_CACHED_WINDOWS = 2**14
_ANCHOR_BITS = 20
# IDF weight of a shingle that occurs in every item.
_MIN_WEIGHT = math.log(2)
_INDEX_BYTES_PER_TEXT_BYTE = 8
_INDEX_BYTES_PER_ENTRY = 4


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    passthrough: Column,
    text: ColumnOrName = "text",
    item_key: str = "item_id",
    item_text: ColumnOrName = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 11,
    max_index_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Return one row per document, with the ``passthrough`` column as ``carried`` and benchmark matches as ``leaks``.

    ``leaks`` holds the best passage for each matched item, sorted by descending similarity. Each entry has the item's
    integer id, the ``similarity``, and the passage's zero-based ``first_word`` and ``n_words``. Ties are broken by the
    earlier passage and the smaller id. An item shorter than ``shingle_words`` words is treated as a single shingle.

    Texts and items that are null or have no words never match, and long texts are not truncated. Duplicate documents
    each get a result, while benchmark items are deduplicated. An empty corpus returns no rows, and an empty benchmark
    produces no leaks. Other columns are ignored, regardless of their names.

    The index is broadcast and the corpus is not shuffled. If the index would exceed ``max_index_bytes``, the benchmark
    is split into shards that are searched sequentially, with the same result. The cost per word grows with the number
    of items and steeply with ``radius``, so reduce ``radius`` for very large benchmarks.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 <= radius < 64:
        raise ValueError(
            "expected shingle_words of at least 1, a threshold in (0, 1] and a radius in 0..63"
        )
    columns = col(item_key).cast("long").alias("item_id"), sanitize_text(
        item_text
    ).alias("text")
    items = benchmark.select(*columns).distinct()
    entry_bytes = (
        _INDEX_BYTES_PER_ENTRY * _STRIDE * HammingIndex.entries_per_fingerprint(radius)
    )
    index_bytes = F.sum(
        octet_length("text").cast("long") * _INDEX_BYTES_PER_TEXT_BYTE + entry_bytes
    )
    n_items, n_bytes = items.agg(count("*"), zeroifnull(index_bytes)).first()
    n_shards = n_bytes // max_index_bytes + 1
    items = items.withColumn("part", pmod(xxhash64("item_id", "text"), n_shards))
    shared = _find_shared_shingles(items, shingle_words)

    result = documents.select(
        passthrough, sanitize_text(text), array().cast(LEAKS_SCHEMA)
    ).toDF("carried", "text", "leaks")
    for shard in range(n_shards):
        ids, texts, _ = items.where(col("part") == shard).toArrow().columns
        hashes, counts, _ = (
            shared.where(array_contains("parts", shard))
            .toArrow()
            .sort_by("shingle")
            .columns
        )
        weights = ShingleWeights(hashes.to_numpy(), counts.to_numpy(), n_items)
        index = ItemIndex(
            ids.to_pylist(),
            texts.combine_chunks(),
            weights,
            shingle_words,
            threshold,
            radius,
        )
        result = store_step(result) if shard else result
        result = result.withColumn(
            "leaks", concat("leaks", map_texts("text", index.leaks, LEAKS_SCHEMA))
        )
    sortable = transform(
        "leaks",
        lambda leak: struct((-leak["similarity"]).alias("order"), leak.alias("leak")),
    )
    return result.select("carried", sort_array(sortable)["leak"].alias("leaks"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    return (
        find_leaks(documents, benchmark, struct("*"), **options)
        .where(F.size("leaks") == 0)
        .select("carried.*")
    )


class ShingleWeights(NamedTuple):
    """Sorted hashes and document frequencies of the shingles that occur in more than one of ``n_items`` items."""

    shared: np.ndarray = np.zeros(0, np.int64)
    n_items_with: np.ndarray = np.zeros(0, np.int64)
    n_items: int = 1

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the IDF weight of each shingle."""
        left, right = (
            self.shared.searchsorted(shingles.view(np.int64), side)
            for side in ("left", "right")
        )
        frequencies = np.ones(len(shingles))
        frequencies[left < right] = self.n_items_with[left[left < right]]
        return np.log1p(self.n_items / frequencies)


class _WindowIndex(NamedTuple):
    """A fingerprint index of windows of ``size`` features. ``members`` holds each window's (item, offset)."""

    size: int
    stride: int
    members: list[tuple[int, int]]
    fingerprints: HammingIndex


class ItemIndex:
    """An index of benchmark items for near-duplicate search over batches of texts."""

    def __init__(
        self,
        ids: list,
        texts: pa.Array,
        weights: ShingleWeights,
        shingle_words: int,
        threshold: float,
        radius: int,
    ):
        self._ids = ids
        self._weights = weights
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._words, _ = _hash_alphanumeric_words(texts)
        widths = np.minimum(
            self._words.sizes, min(shingle_words, _FEATURE_WORDS)
        ).tolist()
        features = {
            width: ngram_hashes(self._words, width) for width in set(widths) - {0}
        }
        items_by_window = defaultdict(list)
        for item, width in enumerate(widths):
            if width:
                items_by_window[
                    width, *_choose_window_size_and_stride(len(features[width][item]))
                ].append(item)

        self._windows: dict[int, list[_WindowIndex]] = defaultdict(list)
        for (width, size, stride), items in items_by_window.items():
            members, fingerprints = [], []
            for item in items:
                windows = SlidingSimHash(features[width][item], size).fingerprints(size)
                first = (len(windows) - stride) // 2
                members += [(item, offset) for offset in range(first, first + stride)]
                fingerprints.append(windows[first : first + stride])
            index = HammingIndex(np.concatenate(fingerprints), radius)
            self._windows[width].append(_WindowIndex(size, stride, members, index))

        # Maximum passage length, in words, that can still meet the threshold for each item.
        self._longest = self._words.sizes.copy()
        self._anchored: dict[int, set[int]] = defaultdict(set)
        shingles = ngram_hashes(self._words, shingle_words)
        for item in np.flatnonzero(shingles.sizes > 1).tolist():
            cumulative_weights = weights.of(shingles[item]).cumsum()
            self._longest[item] += math.ceil(
                cumulative_weights[-1] * (1 / threshold - 1) / _MIN_WEIGHT
            )
            for anchor in shingles[item][
                _select_anchor_positions(cumulative_weights, threshold)
            ].tolist():
                self._anchored[anchor].add(item)
        self._may_be_anchor = np.zeros(2**_ANCHOR_BITS, bool)
        self._may_be_anchor[
            [anchor >> 64 - _ANCHOR_BITS for anchor in self._anchored]
        ] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return an unordered list of leaks for each text in a batch."""
        words, word_positions = _hash_alphanumeric_words(texts)
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for row, item, start, stop in self._surroundings(words):
            similarity, offset, n_words = self._best_passage(
                words[row][start:stop], item
            )
            if similarity >= self._threshold:
                first, last = word_positions[row][start + offset :][
                    [0, n_words - 1]
                ].tolist()
                best[row][item] = max(
                    best[row].get(item, ()), (similarity, -first, last - first + 1)
                )
        matches = [
            [
                (self._ids[item], score, -first, n)
                for item, (score, first, n) in row.items()
            ]
            for row in best
        ]
        fields = {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
        }
        return pa.array(matches, pa.list_(pa.struct(fields)))

    def _surroundings(self, words: Ragged) -> list[list[int]]:
        """Return [row, item, start, stop] word spans that cover every duplicate overlapping a candidate.

        Overlapping spans for the same row and item are merged.
        """
        candidates = set(self._anchor_hits(words))
        spans = []
        for width in self._windows:
            candidates.update(self._candidates(words, width))
        for row, item, offset in sorted(candidates):
            start = max(0, offset - self._longest[item])
            stop = offset + self._words.sizes[item] + self._longest[item]
            if spans and spans[-1][:2] == [row, item] and start <= spans[-1][3]:
                spans[-1][3] = stop
            else:
                spans.append([row, item, start, stop])
        return spans

    def _anchor_hits(self, words: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item, offset in the text) for each shingle that matches an item's anchor."""
        shingles = ngram_hashes(words, self._shingle_words)
        positions = np.flatnonzero(
            self._may_be_anchor.take(
                (shingles.values >> 64 - _ANCHOR_BITS).view(np.int64)
            )
        )
        rows = shingles.offsets.searchsorted(positions, "right") - 1
        offsets = positions - shingles.offsets[rows]
        for row, offset, shingle in zip(
            rows.tolist(), offsets.tolist(), shingles.values[positions].tolist()
        ):
            for item in self._anchored.get(shingle, ()):
                yield row, item, offset

    def _candidates(self, words: Ragged, width: int) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item, estimated item start) for each window within the Hamming radius of an item fingerprint."""
        features = ngram_hashes(words, width)
        windows = self._windows[width]
        max_size = max(window.size for window in windows)
        for base in range(0, len(features.values), _CACHED_WINDOWS):
            simhash = SlidingSimHash(
                features.values[base : base + _CACHED_WINDOWS + max_size - 1], max_size
            )
            for size, stride, members, index in windows:
                for step, member in set(
                    index.search(
                        simhash.fingerprints(size, stride)[: _CACHED_WINDOWS // stride]
                    )
                ):
                    position, (item, offset) = base + step * stride, members[member]
                    row = features.offsets.searchsorted(position, "right") - 1
                    text_length = features.sizes[row]
                    item_length = self._words.sizes[item] - width + 1
                    if (
                        start := position - features.offsets[row]
                    ) + size <= text_length:
                        yield row, item, max(
                            0, min(start - offset, text_length - item_length)
                        )

        # A text too short to guarantee an aligned window may still contain most of an item, so fingerprint it whole.
        short_rows = np.flatnonzero(
            (features.sizes > 0) & (features.sizes < max_size + _STRIDE)
        )
        text_fingerprints = np.array(
            [_fingerprint(features[row]) for row in short_rows], np.uint64
        )
        for size, stride, members, index in windows:
            for position, member in set(index.search(text_fingerprints)):
                if features.sizes[short_rows[position]] < size + stride - 1:
                    yield short_rows[position], members[member][0], 0

    def _best_passage(self, words: np.ndarray, item: int) -> tuple[float, int, int]:
        """Return the weighted Jaccard similarity, start and length of the passage in ``words`` closest to ``item``.

        Passages that cannot meet the threshold are pruned.
        """
        target = self._words[item]
        size = min(len(target), self._shingle_words)
        hashes = ngram_hashes(
            Ragged(
                np.concatenate([words, target]),
                sizes_to_offsets([len(words), len(target)]),
            ),
            size,
        )
        shingles, codes = np.unique(hashes.values, return_inverse=True)
        text_codes = codes[: hashes.sizes[0]]
        item_codes = codes[hashes.sizes[0] :]
        idf = self._weights.of(shingles)
        item_counts = np.bincount(item_codes, minlength=len(shingles))[text_codes]
        weights = idf[text_codes]
        item_weight = idf[item_codes].sum()
        matches = item_counts > 0
        prev_occurrences = _find_previous_occurrences(text_codes, item_counts)

        # Prepending a matching shingle improves a passage's similarity, unless it only displaces a later occurrence.
        improves_score = matches.copy()
        improves_score[prev_occurrences[prev_occurrences >= 0]] = False
        can_meet_threshold = (
            (weights * matches)[::-1].cumsum()[::-1] / item_weight
        ).round(12) >= self._threshold
        best = 0.0, 0, 0
        for start in np.flatnonzero(
            matches & can_meet_threshold & ~np.r_[False, improves_score][:-1]
        ).tolist():
            span = slice(start, start + self._longest[item])
            intersection = (weights[span] * (prev_occurrences[span] < start)).cumsum()
            # Round so that floating-point error does not reject a similarity exactly equal to the threshold.
            similarities = (
                intersection / (item_weight + weights[span].cumsum() - intersection)
            ).round(12)
            if similarities[end := int(similarities.argmax())] > best[0]:
                best = float(similarities[end]), start, end + size
            if best[0] >= 1:
                break
        return best


def _select_anchor_positions(
    cumulative_weights: np.ndarray, threshold: float
) -> np.ndarray:
    """Select shingle positions so that any span with a ``threshold`` fraction of the item's weight contains one."""
    n_segments = min(
        math.floor(1 / threshold) + 1,
        math.ceil(cumulative_weights[-1] / _MIN_WEIGHT) + 1,
    )
    return cumulative_weights.searchsorted(
        cumulative_weights[-1] * np.arange(1, n_segments) / n_segments
    )


def _find_previous_occurrences(values: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Return the index of each value's ``lags[i]``-th previous occurrence, or -1. A lag of 0 returns its own index."""
    order = np.argsort(values, kind="stable")
    lag_ranks = np.arange(len(values)) - lags[order]
    candidates = order[np.maximum(lag_ranks, 0)]
    previous = np.empty(len(values), np.int64)
    previous[order] = np.where(
        (lag_ranks >= 0) & (values[candidates] == values[order]), candidates, -1
    )
    return previous


def _find_shared_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``shingle`` found in multiple items, with its item count ``n`` and benchmark shards (``parts``)."""
    hashes = map_texts(
        "text", partial(_build_shingle_lists, shingle_words), "array<bigint>"
    )
    shingles = items.select(explode(array_distinct(hashes)).alias("shingle"), "part")
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("n"), collect_set("part").alias("parts")
    )
    return store_step(shingle_counts.where("n > 1"))


def _build_shingle_lists(shingle_words: int, texts: pa.Array) -> pa.Array:
    shingles = ngram_hashes(_hash_alphanumeric_words(texts)[0], shingle_words)
    return pa.ListArray.from_arrays(shingles.offsets, shingles.values.view(np.int64))


def _hash_alphanumeric_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the hashes of normalized words that contain a letter or digit, and their original word positions."""
    words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC")), r"[^\pL\pN]+", ""
    )
    is_nonempty = words.each(pc.not_equal(normalized, ""))
    codes = words.codes
    positions = Ragged(
        np.arange(len(is_nonempty)) - codes.offsets[:-1].repeat(codes.sizes),
        codes.offsets,
    )
    return Words(normalized, codes).hashes().where(is_nonempty), positions.where(
        is_nonempty
    )


def _choose_window_size_and_stride(n_features: int) -> tuple[int, int]:
    """Return an item's window size and stride, such that ``stride`` consecutive windows fit within the item."""
    stride = _STRIDE if n_features >= _MIN_FEATURES_TO_STRIDE else 1
    max_size = n_features - stride + 1
    shift = max(max_size.bit_length() - 3, 0)
    return max_size >> shift << shift, stride


def _fingerprint(features: np.ndarray) -> np.uint64:
    return SlidingSimHash(features, len(features)).fingerprints(len(features))[0]
