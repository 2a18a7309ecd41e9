"""A bit-level language model based on online logistic context mixing.

Each bit is predicted in four stages, all in log-odds space:

1. *Predictors.* For each order, the preceding bytes and the bit prefix of the current byte are hashed to a counter of
   how often 0 and 1 followed that context in the corpus.
2. *Gated mixer.* The predictions are combined in a weighted sum. The weight set is selected by the bit's position in
   its byte and by the number of predictors with nonzero log odds.
3. *Adaptive probability map.* A learned curve for the current bit prefix calibrates the mixed prediction.
4. *Document mixer.* During scoring, prediction errors update per-document weights for the rest of that document.

Stages 1 to 3 depend only on a byte n-gram (*gram*): a byte and the few bytes before it. Spark therefore aggregates the
corpus into n-gram counts for training, and scoring evaluates each distinct n-gram only once per batch.

Text is normalized before modelling: A-Z is lowercased, words are joined by single spaces, and a line feed is appended.
"""

import logging
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from cohortkit.functions.columns import ColumnOrName
from cohortkit.llm.ragged import Ragged, sizes_to_offsets, concat_ranges, is_run_start
from cohortkit.llm.tasks import (
    Batches,
    Increments,
    map_batches,
    map_texts_buffered,
    store_step,
    tally,
    iter_text_blocks,
    sanitize_text,
)
from cohortkit.llm.words import GOLDEN_RATIO_64, mix_hash
from cohortkit.session import get_shuffle_partitions
from cohortkit.sources.scratch import scratch_scope

# Distinct n-grams in ascending order, and their counts.
GramCounts = tuple[np.ndarray, np.ndarray]

_MAX_ORDER = 7
# An n-gram adds at most eight highest-order bit contexts, and shares most lower-order contexts with other n-grams.
_COUNTERS_PER_GRAM, _MIN_TABLE_BITS = 8, 22
_PRIOR_COUNT = 0.2
_MAP_LIMIT = 12
_MAP_POINTS = 2 * _MAP_LIMIT + 2
_STREAM_GRAMS = 200_000
_LEARNING_STEP_GRAMS, _LEARNING_RATE = 250, 0.05
_READING_STEP_BYTES = 128
_READING_RATE = 0.03
_READING_INERTIA = 1e4
_CACHED_GRAMS = 4096
_CACHED_TEXTS = 32
_CACHED_COUNTERS = 2**16
_LOOKUP_STEP_GRAMS, _RECENT_GRAM_BITS = 2**14, 22
_GRAMS_PER_SHIPMENT, _MIN_BUCKETS = 2**20, 256

# Lookup tables by byte value: its bits, most significant first, and the prefix before each bit, with a leading 1.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float32
)
_KNOWN_BITS = np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Contexts:
    """One predictor per context length (in bytes) in ``orders``, sharing a hash table of ``2**table_bits`` counters.

    If ``table_bits`` is unset, the table is sized to the corpus, since hash collisions merge unrelated contexts. The
    table is broadcast, so it is capped at ``max_table_bits``, with a warning. Each counter uses 4 bytes in the model.
    During fitting, it uses 8 bytes in a broadcast variable and 8 in each task.
    """

    orders: Sequence[int] = (1, 2, 3, 4, 5)
    table_bits: int | None = None
    max_table_bits: int = 24

    def __post_init__(self) -> None:
        if not self.orders or not all(
            0 <= order <= _MAX_ORDER for order in self.orders
        ):
            raise ValueError(f"orders must lie in 0..{_MAX_ORDER}, got {self.orders!r}")

    def sized_for(self, n_grams: int) -> "Contexts":
        """Return a copy sized for ``n_grams`` distinct n-grams, or ``self`` if ``table_bits`` is already set."""
        if self.table_bits is not None:
            return self
        n_bits = max(_MIN_TABLE_BITS, (_COUNTERS_PER_GRAM * n_grams - 1).bit_length())
        if n_bits > self.max_table_bits:
            log.warning(
                "%d grams need %d table bits, but max_table_bits is %d",
                n_grams,
                n_bits,
                self.max_table_bits,
            )
        return replace(self, table_bits=min(n_bits, self.max_table_bits))

    @property
    def n_counters(self) -> int:
        """The padded table size. A context's counters are contiguous and may extend past the last hash slot."""
        return 2**self.table_bits + 256

    def grams(self, texts: pa.Array) -> Ragged:
        """Return each normalized text's byte n-grams, packed into integers with the predicted byte as the low byte."""
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        )
        padded = pc.binary_join_element_wise(
            "\n" * _MAX_ORDER, pc.binary_join(words, " "), "\n", ""
        )
        data = Ragged.from_binary(padded, np.uint8)
        windows = np.ndarray(
            len(data.values) - _MAX_ORDER, ">u8", data.values, strides=(1,)
        )
        grams = windows & np.uint64(256 ** (max(self.orders) + 1) - 1)
        sizes = data.sizes - _MAX_ORDER
        padding = concat_ranges(
            data.offsets[1:-1] - _MAX_ORDER, np.full(len(data) - 1, _MAX_ORDER)
        )
        return Ragged(np.delete(grams, padding), sizes_to_offsets(sizes))

    def counters(self, grams: np.ndarray) -> np.ndarray:
        """Return the counter index for each predictor, n-gram and bit."""
        contexts = np.stack(
            [(grams >> 8 & 256**order - 1) << 3 | order for order in self.orders]
        )
        return (mix_hash(contexts) >> 64 - self.table_bits).view(np.int64)[
            :, :, None
        ] + _lookup_by_byte(_KNOWN_BITS, grams)


class Mixer:
    """A gated mixer and adaptive probability map, stored as one parameter vector so trained copies can be averaged."""

    def __init__(self, n_inputs: int, parameters: np.ndarray | None = None):
        self._n_gates = 8 * (n_inputs + 1)
        self._n_weights = n_inputs * self._n_gates
        if parameters is None:
            parameters = np.r_[
                np.full(self._n_weights, 1 / n_inputs), np.zeros(256 * _MAP_POINTS)
            ]
        self.parameters = parameters.astype(np.float32)
        self._squared_steps = np.ones(len(parameters))

    def predict(self, grams: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Combine the predictors' log odds into the log odds of a 1 for each n-gram and bit."""
        return self._forward(grams, inputs)[-1]

    def learn(self, grams: np.ndarray, inputs: np.ndarray, counts: np.ndarray) -> None:
        """Run a forward pass and take one AdaGrad step on the log loss, weighting each n-gram by its count."""
        weight_idx, mixed, knot, fraction, calibrated = self._forward(grams, inputs)
        bits = _lookup_by_byte(_BITS, grams)
        n_params = len(self.parameters)
        mixer_error, map_error = (
            (bits - _sigmoid(logits)) * counts[:, None]
            for logits in (mixed, calibrated)
        )
        terms = (
            (weight_idx, inputs * mixer_error),
            (knot, (1 - fraction) * map_error),
            (knot + 1, fraction * map_error),
        )
        step = sum(
            np.bincount(indices.ravel(), values.ravel(), n_params)
            for indices, values in terms
        )
        self._squared_steps += step**2
        self.parameters += _LEARNING_RATE * step / np.sqrt(self._squared_steps)

    def _forward(self, grams: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        gates = 8 * (inputs != 0).sum(axis=0, dtype=np.uint8) + np.arange(8)
        weight_idx = gates + np.arange(0, self._n_weights, self._n_gates)[:, None, None]
        mixed = (self.parameters.take(weight_idx) * inputs).sum(axis=0)
        position = mixed.clip(-_MAP_LIMIT, _MAP_LIMIT) + _MAP_LIMIT
        knot = (
            self._n_weights
            + _MAP_POINTS * _lookup_by_byte(_KNOWN_BITS, grams)
            + position.astype(np.int64)
        )
        fraction = position - np.floor(position)
        calibrated = (
            mixed
            + (1 - fraction) * self.parameters.take(knot)
            + fraction * self.parameters.take(knot + 1)
        )
        return weight_idx, mixed, knot, fraction, calibrated


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model. Its size is bounded by ``contexts``, so it can be broadcast regardless of corpus size."""

    contexts: Contexts
    log_odds: np.ndarray
    mixer: Mixer

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: ColumnOrName = "text",
        contexts: Contexts = Contexts(),
    ) -> "ContextMixingModel":
        """Fit the model on every byte of every row, including duplicate rows. Null text is treated as empty.

        The result is independent of the input partitioning. An empty corpus gives every bit a probability of 0.5.
        """
        with scratch_scope(documents.sparkSession):
            grams = _count_grams(
                documents.select(sanitize_text(text).alias("text")), contexts
            )
            n_grams = grams.count()
            contexts = contexts.sized_for(n_grams)
            n_shards = max(1, math.ceil(n_grams / _STREAM_GRAMS))
            hash_key = xxhash64("gram")
            shards = grams.repartitionById(
                n_shards, pmod(hash_key, n_shards).cast("int")
            ).sortWithinPartitions(hash_key)
            zero_counts, one_counts = (
                _count_bits(shards, contexts, bit) for bit in (0, 1)
            )
            mixer = _train_mixer(shards, contexts, zero_counts, one_counts)
        return cls(contexts, _log_odds_in_place(zero_counts, one_counts), mixer)

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return a struct column of ``n_bytes``, ``bits`` (code length), ``bits_per_byte`` and ``log10_probability``.

        Each normalized text is scored in full, starting from the fitted state, so rows are scored independently.
        A null or empty text counts as one byte, the terminator.
        """
        schema = "n_bytes bigint, bits double, bits_per_byte double, log10_probability double"
        return map_texts_buffered(text, self.code, schema)

    def code(self, texts: pa.Array) -> pa.Array:
        """Compute the ``score`` structs for one batch of texts."""
        grams = self.contexts.grams(texts)
        distinct, codes = _dictionary_encode(grams.values)
        grams = Ragged(codes, grams.offsets)
        logits = self._evidence(distinct)

        bits = np.empty(len(grams))
        longest_first = np.argsort(-grams.sizes)
        for start in range(0, len(grams), _CACHED_TEXTS):
            rows = longest_first[start : start + _CACHED_TEXTS]
            bits[rows] = _compute_online_code_lengths(
                logits, grams.values, grams.offsets[rows], grams.sizes[rows]
            )
        columns = {
            "n_bytes": grams.sizes,
            "bits": bits,
            "bits_per_byte": bits / grams.sizes,
            "log10_probability": -math.log10(2) * bits,
        }
        return pa.record_batch(columns).to_struct_array()

    def _evidence(self, grams: np.ndarray) -> np.ndarray:
        """Return the log odds of the observed bits, indexed by n-gram, bit and source.

        The sources are the calibrated mixer output, then each predictor. An extra all-zero last row serves as padding.
        """
        logits = np.zeros(
            (len(grams) + 1, 8, 1 + len(self.contexts.orders)), np.float32
        )
        for start in range(0, len(grams), _CACHED_GRAMS):
            chunk = grams[start : start + _CACHED_GRAMS]
            inputs = self.log_odds.take(self.contexts.counters(chunk))
            signs = 2 * _lookup_by_byte(_BITS, chunk) - 1
            for source, source_logits in enumerate(
                [self.mixer.predict(chunk, inputs), *inputs]
            ):
                logits[start : start + len(chunk), :, source] = signs * source_logits
        return logits


def _dictionary_encode(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the index of each input n-gram among them.

    Most lookups hit a hash table of recently seen n-grams, so only the cache misses need sorting.
    """
    cache = np.zeros(2**_RECENT_GRAM_BITS, np.int32)
    codes = np.empty(len(grams), np.int32)
    entries, n_entries = np.empty_like(grams), 1
    entries[:1] = grams[:1]
    for start in range(0, len(grams), _LOOKUP_STEP_GRAMS):
        chunk = grams[start : start + _LOOKUP_STEP_GRAMS]
        slots = (chunk * GOLDEN_RATIO_64 >> 64 - _RECENT_GRAM_BITS).view(np.int64)
        chunk_codes = cache.take(slots)
        misses = np.flatnonzero(entries.take(chunk_codes) != chunk)
        entries[n_entries : n_entries + len(misses)] = chunk[misses]
        cache[slots[misses]] = chunk_codes[misses] = np.arange(
            n_entries, n_entries + len(misses)
        )
        codes[start : start + len(chunk)], n_entries = chunk_codes, n_entries + len(
            misses
        )
    distinct, inverse = np.unique(entries[:n_entries], return_inverse=True)
    return distinct, inverse.astype(np.int32)[codes]


def _compute_online_code_lengths(
    logits: np.ndarray, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each text's code length in bits. Texts must be sorted by descending length.

    All texts advance together, one chunk at a time. Each chunk is scored before it updates its text's weights.
    """
    weights = np.zeros((len(sizes), 1, logits.shape[2]), np.float32)
    weights[:, :, 0] = 1
    squared_steps = np.full_like(weights, _READING_INERTIA)
    bits = np.zeros(len(sizes))
    for offset in range(0, sizes[0], _READING_STEP_BYTES):
        n_active = np.count_nonzero(sizes > offset)
        indices = np.arange(offset, offset + _READING_STEP_BYTES)
        rows = np.where(
            indices < sizes[:n_active, None],
            codes.take(starts[:n_active, None] + indices, mode="clip"),
            -1,
        )
        inputs = logits.take(rows, axis=0).reshape(
            n_active, 8 * _READING_STEP_BYTES, -1
        )
        likelihoods = _sigmoid(weights[:n_active] @ inputs.transpose(0, 2, 1))
        bits[:n_active] -= np.log2(likelihoods).sum(axis=(1, 2))
        step = (1 - likelihoods) @ inputs
        squared_steps[:n_active] += step**2
        weights[:n_active] += _READING_RATE * step / np.sqrt(squared_steps[:n_active])
    # Subtract the eight bits added by each padding byte in a text's last chunk.
    return np.maximum(bits - 8 * (-sizes % _READING_STEP_BYTES), 0)


def _count_grams(texts: DataFrame, contexts: Contexts) -> DataFrame:
    """Return each distinct ``gram`` with its count ``n``.

    Tasks shuffle packed arrays by hash bucket, which is much cheaper than shuffling one row per n-gram.
    """
    n_buckets = max(_MIN_BUCKETS, 2 * get_shuffle_partitions(texts.sparkSession))

    def count_partition(batches: Batches) -> Batches:
        partials = (
            np.unique(contexts.grams(batch["text"]).values, return_counts=True)
            for batch in iter_text_blocks(batches)
        )
        for grams, counts in _accumulate_counts(partials, _GRAMS_PER_SHIPMENT):
            buckets = ((mix_hash(grams) >> 32) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order, sizes = buckets.argsort(stable=True), np.bincount(buckets)
            packed = (
                Ragged(
                    array.take(order), sizes_to_offsets(sizes[sizes > 0])
                ).to_binary()
                for array in (grams, counts)
            )
            yield pa.record_batch(
                [np.flatnonzero(sizes), *packed], ["bucket", "grams", "counts"]
            )

    def sum_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            (
                np.frombuffer(grams.as_py(), np.uint64),
                np.frombuffer(counts.as_py(), np.int64),
            )
            for batch in batches
            for grams, counts in zip(batch["grams"], batch["counts"])
        )
        for grams, counts in _accumulate_counts(partials):
            yield pa.record_batch({"gram": grams.view(np.int64), "n": counts})

    partial_counts = map_batches(
        texts, count_partition, "bucket bigint, grams binary, counts binary"
    )
    return store_step(
        partial_counts.groupBy("bucket").applyInArrow(
            sum_bucket, "gram bigint, n bigint"
        )
    )


def _accumulate_counts(
    partials: Iterable[GramCounts], flush_threshold: float = math.inf
) -> Iterator[GramCounts]:
    """Yield merged partial counts, flushing the buffer whenever it reaches ``flush_threshold`` distinct n-grams."""
    buffer, n_buffered = [], 0
    for partial in partials:
        buffer.append(partial)
        n_buffered += len(partial[0])
        # Deferring the merge until the buffer has doubled keeps the total work proportional to the input size.
        if n_buffered >= min(2 * len(buffer[0][0]), flush_threshold):
            buffer = [_merge_counts(buffer)]
            if (n_buffered := len(buffer[0][0])) >= flush_threshold:
                yield buffer.pop()
                n_buffered = 0
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(partials: Sequence[GramCounts]) -> GramCounts:
    grams, counts = map(np.concatenate, zip(*partials))
    order = grams.argsort(stable=True)
    grams = grams.take(order)
    starts = np.flatnonzero(is_run_start(grams))
    return grams.take(starts), np.add.reduceat(counts.take(order), starts)


def _count_bits(shards: DataFrame, contexts: Contexts, bit: int) -> np.ndarray:
    """Count occurrences of ``bit`` per counter. A separate pass per bit value halves each task's table size."""

    def iter_increments(batches: Batches) -> Increments:
        for batch in batches:
            grams = batch["gram"].to_numpy().view(np.uint64)
            counts = batch["n"].to_numpy().astype(float).repeat(8)
            positions = np.flatnonzero(_lookup_by_byte(_BITS, grams) == bit)
            for counters in contexts.counters(grams):
                yield counters.take(positions), counts.take(positions)

    return tally(shards, contexts.n_counters, iter_increments)


def _train_mixer(
    shards: DataFrame,
    contexts: Contexts,
    zero_counts: np.ndarray,
    one_counts: np.ndarray,
) -> Mixer:
    """Train one mixer online per partition, then average their parameters, weighted by each partition's byte count."""
    n_inputs = len(contexts.orders)
    n_bytes = zero_counts.nbytes
    # Idle workers retain broadcast values, so the counts are decompressed only for the duration of a task.
    counts_bc = shards.sparkSession.sparkContext.broadcast(
        [zlib.compress(table, 1) for table in (zero_counts, one_counts)]
    )
    size = len(Mixer(n_inputs).parameters) + 1

    def train_partition(batches: Batches) -> Increments:
        if not (all_batches := list(batches)):
            return
        partition = pa.concat_batches(all_batches)
        mixer = Mixer(n_inputs)
        all_grams = partition["gram"].to_numpy().view(np.uint64)
        counts = partition["n"].to_numpy()
        tables = [
            np.frombuffer(zlib.decompress(blob, bufsize=n_bytes), np.float32)
            for blob in counts_bc.value
        ]
        for start in range(0, len(partition), _LEARNING_STEP_GRAMS):
            grams = all_grams[start : start + _LEARNING_STEP_GRAMS]
            counters = contexts.counters(grams)
            bits = _lookup_by_byte(_BITS, grams)
            # Use leave-one-out counts. Otherwise a context seen only once would look like a perfect predictor.
            inputs = _log_odds(
                tables[0].take(counters) - (1 - bits), tables[1].take(counters) - bits
            )
            mixer.learn(grams, inputs, counts[start : start + _LEARNING_STEP_GRAMS])
        yield np.arange(size), np.r_[mixer.parameters.astype(float), 1] * counts.sum()

    totals = tally(shards, size, train_partition)
    counts_bc.destroy()
    return Mixer(n_inputs, totals[:-1] / totals[-1] if totals[-1] else None)


def _lookup_by_byte(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    return table.take(grams.astype(np.uint8), axis=0)


def _log_odds(zero_counts: np.ndarray, one_counts: np.ndarray) -> np.ndarray:
    return np.log((one_counts + _PRIOR_COUNT) / (zero_counts + _PRIOR_COUNT))


def _log_odds_in_place(zero_counts: np.ndarray, one_counts: np.ndarray) -> np.ndarray:
    """Compute ``_log_odds`` in place, overwriting ``one_counts`` to avoid allocating another table."""
    for start in range(0, len(one_counts), _CACHED_COUNTERS):
        chunk = slice(start, start + _CACHED_COUNTERS)
        one_counts[chunk] = _log_odds(zero_counts[chunk], one_counts[chunk])
    return one_counts


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 60)))
