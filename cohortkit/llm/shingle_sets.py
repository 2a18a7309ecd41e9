"""Build each document's set of word shingles, ordered by ascending document frequency.

This ordering needs the document frequency of every shingle, and a corpus has about as many shingles as words. One row
per shingle would shuffle many times the corpus size, so shingles are packed into binary columns at 8 bytes each:

1. Each *block* of documents sends its distinct shingles, with their counts in the block, to their hash *buckets*.
   With this pre-aggregation, even a very common shingle reaches its bucket once per block, not once per document.
2. Each bucket sums the counts, and responds only for shingles that occur in more than one document.
3. Each block uses the responses to build the ordered set of each of its documents.

A shingle that is unique to one document would sort first and can never match, so it only counts towards the set size.

A *posting* is a 52-bit shingle hash followed by the 12-bit index of a document within its block. A *token* is the
shingle's log-scale frequency bin followed by that hash. Sorting tokens puts the rarest shingles first.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cohortkit.functions.columns import ColumnOrName
from cohortkit.llm.ragged import Ragged, sizes_to_offsets, sorted_distinct, is_run_start
from cohortkit.llm.tasks import (
    BLOCK_ROW_BITS,
    Batches,
    map_batches,
    store_step,
    iter_text_blocks,
    sanitize_text,
)
from cohortkit.llm.words import Words, shingle_hashes
from cohortkit.session import get_shuffle_partitions

_HASH_BITS = 64 - BLOCK_ROW_BITS
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_STEPS_PER_DOUBLING = 48
_TOP_STEP = 2 ** (BLOCK_ROW_BITS - 1) - 1


def build_shingle_sets(
    documents: DataFrame,
    key: Column,
    text: ColumnOrName,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return a materialized table of shingle sets, with one row per input row.

    Each row has its ``key``, a unique id ``node`` and the ``size`` of its set. ``shared`` holds the ascending tokens of
    the shingles that also occur in other rows, and ``digest`` is a hash that is equal for identical sets. Both are null
    if the row shares too few shingles to reach ``threshold`` with any other row.
    """
    df = documents.select(key.alias("key"), sanitize_text(text).alias("text"))
    n_bytes = documents.agg(F.sum(octet_length(text))).first()[0] or 0
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_buckets = n_partitions * (n_bytes // (n_partitions * _TEXT_BYTES_PER_BUCKET) + 1)

    def emit_requests(batches: Batches) -> Batches:
        for block_id, block in enumerate(
            iter_text_blocks(batches), TaskContext.get().partitionId() << 20
        ):
            yield _build_frequency_requests(block, block_id, shingle_words, n_buckets)

    key_type = df.schema["key"].dataType
    message_schema = StructType.fromDDL(
        "bucket int, block bigint, postings binary, numbers binary"
    )
    message_schema = message_schema.add("keys", ArrayType(key_type))
    result_schema = StructType.fromDDL(
        "node bigint, size bigint, digest binary, shared array<bigint>"
    ).add("key", key_type)
    # Sort so that a retried task builds the same blocks, even if its rows arrive in a different order.
    requests_df = map_batches(
        df.sortWithinPartitions(xxhash64("key", "text")), emit_requests, message_schema
    )
    responses_df = (
        requests_df.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_build_frequency_responses, message_schema)
    )
    return store_step(
        responses_df.groupBy("block").applyInArrow(
            lambda messages: _build_ordered_sets(messages, threshold), result_schema
        )
    )


def _build_frequency_requests(
    block: pa.RecordBatch, block_id: int, shingle_words: int, n_buckets: int
) -> pa.RecordBatch:
    """Build one message per bucket with each shingle's first posting and count, plus a final pass-through message.

    The pass-through message has a negative bucket and is forwarded unchanged. It holds the block's remaining postings,
    set sizes and keys.
    """
    shingles = shingle_hashes(
        Words.of(pc.ascii_lower(block["text"])).hashes(), shingle_words
    )
    postings = sorted_distinct(
        _extract_hash(shingles.values) << BLOCK_ROW_BITS
        | shingles.owners.view(np.uint64)
    )
    is_first = is_run_start(_extract_hash(postings))
    first_postings = postings[is_first]
    counts = np.diff(np.flatnonzero(is_first), append=len(postings))
    sizes = np.bincount(_extract_document_index(postings), minlength=len(block))

    buckets = ((first_postings >> 32) * n_buckets >> 32).view(np.int64)
    offsets = np.append(np.flatnonzero(is_run_start(buckets)), len(first_postings))
    counts_and_sizes = np.concatenate([counts.astype(np.uint16), sizes.view(np.uint16)])
    key_offsets = np.append(np.zeros_like(offsets), len(block))
    messages = {
        "bucket": np.append(
            buckets[offsets[:-1]], -1 - xxh3_64_intdigest(b"", block_id) % n_buckets
        ).astype(np.int32),
        "block": np.full(len(offsets), block_id),
        "postings": Ragged(
            np.concatenate([first_postings, postings[~is_first]]),
            np.append(offsets, len(postings)),
        ).to_binary(),
        "numbers": Ragged(
            counts_and_sizes, np.append(offsets, len(counts_and_sizes))
        ).to_binary(),
        "keys": pa.ListArray.from_arrays(key_offsets, block["key"]),
    }
    return pa.record_batch(messages)


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    """Filter each request to the postings of shared shingles, and replace their counts with frequency bins."""
    if questions["bucket"][0].as_py() < 0:
        return questions
    postings, counts = _unpack_messages(questions, np.uint16)
    order = np.argsort(postings.values)
    by_shingle = Ragged(
        order,
        np.append(
            np.flatnonzero(is_run_start(_extract_hash(postings.values[order]))),
            len(order),
        ),
    )
    frequencies = np.empty(len(order), np.int64)
    frequencies[order] = by_shingle.sums(counts[order]).repeat(by_shingle.sizes)

    shared = postings.where(frequencies > 1)
    bins = np.minimum(
        _STEPS_PER_DOUBLING * np.log2(frequencies[frequencies > 1]), _TOP_STEP
    ).astype(np.uint16)
    response_columns = {
        "postings": shared.to_binary(),
        "numbers": Ragged(bins, shared.offsets).to_binary(),
    }
    return pa.table(
        dict(zip(questions.column_names, questions.columns)) | response_columns
    ).filter(shared.sizes > 0)


def _build_ordered_sets(messages: pa.Table, threshold: Fraction) -> pa.Table:
    passthrough = messages.filter(pc.less(messages["bucket"], 0))
    first_postings, bins = _unpack_messages(
        messages.filter(pc.greater_equal(messages["bucket"], 0)).sort_by("bucket"),
        np.uint16,
    )
    remaining_postings, sizes = _unpack_messages(passthrough, np.int64)
    bins = np.concatenate(
        [bins, bins[first_postings.values.searchsorted(remaining_postings.values) - 1]]
    )
    postings = np.concatenate([first_postings.values, remaining_postings.values])
    tokens = (bins.astype(np.uint64) << _HASH_BITS | _extract_hash(postings)).view(
        np.int64
    )
    doc_indices = _extract_document_index(postings)

    n_shared = np.bincount(doc_indices, minlength=len(sizes))
    is_candidate = (n_shared > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    tokens = tokens[is_candidate[doc_indices]]
    doc_indices = doc_indices[is_candidate[doc_indices]]
    shared = Ragged(
        tokens[np.lexsort([tokens, doc_indices])],
        sizes_to_offsets(n_shared * is_candidate),
    )
    node_ids = (messages["block"][0].as_py() << BLOCK_ROW_BITS) + np.arange(len(sizes))
    # A set containing a unique shingle cannot equal any other set, so seed its digest with its node id.
    seeds = np.where(n_shared == sizes, 0, node_ids + 1).tolist()
    digests = [
        xxh3_128_digest(shared[row], seed) if is_candidate[row] else None
        for row, seed in enumerate(seeds)
    ]
    columns = {
        "node": node_ids,
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "shared": pa.ListArray.from_arrays(
            shared.offsets, shared.values, mask=pa.array(~is_candidate)
        ),
        "key": pc.list_flatten(passthrough["keys"]),
    }
    return pa.table(columns)


def _unpack_messages(messages: pa.Table, dtype: type) -> tuple[Ragged, np.ndarray]:
    numbers = Ragged.from_binary(messages["numbers"].combine_chunks(), dtype)
    return (
        Ragged.from_binary(messages["postings"].combine_chunks(), np.uint64),
        numbers.values,
    )


def _extract_hash(postings: np.ndarray) -> np.ndarray:
    return postings >> BLOCK_ROW_BITS


def _extract_document_index(postings: np.ndarray) -> np.ndarray:
    return postings.astype(np.uint16) % 2**BLOCK_ROW_BITS
