"""A linear toxicity classifier on character n-grams that are scaled by naive Bayes log-count ratios.

This is the method of Wang and Manning, "Baselines and Bigrams" (2012), with logistic loss so that scores are
probabilities. A text's features are the hashed character n-grams of its lowercased, space-padded words. Features
record presence rather than frequency, so a few abusive words are not diluted by a long text.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, zeroifnull
from pyspark.sql.types import StructType

from cohortkit.functions.columns import ColumnOrName
from cohortkit.functions.draws import DEFAULT_SEED, SeededRandom
from cohortkit.llm.ragged import Ragged, sorted_distinct
from cohortkit.llm.tasks import (
    Batches,
    Increments,
    map_batches,
    map_texts,
    store_step,
    accumulate_slices,
    iter_text_blocks,
    sanitize_text,
)
from cohortkit.llm.words import GOLDEN_RATIO_64, Words, mix_hash
from cohortkit.sources.scratch import cached, scratch_scope

_HASH_BITS = 22
_COUNTING_BLOCK_BYTES = 2**19
_CACHED_CHARACTERS = 2**15
_MIN_ROWS_PER_TASK = 1000
# A G statistic of 20 corresponds to a p-value of about 1e-5 for independence between an n-gram and the label.
_MIN_EVIDENCE = 20


@dataclass(frozen=True)
class NgramFeatures:
    """The selected n-gram hashes and their log-count ratios, which serve as feature values."""

    sizes: Sequence[int]
    hashes: np.ndarray
    ratios: np.ndarray

    def present(self, texts: pa.Array) -> Ragged:
        """Return the sorted feature indices of the selected n-grams present in each text."""
        words, matches = Words.of(texts), []
        for vocab_indices, hashes in _iter_ngram_hashes(words.vocabulary, self.sizes):
            feature_indices = self._position_of.take(hashes)
            matches.append(
                (
                    vocab_indices[feature_indices >= 0],
                    feature_indices[feature_indices >= 0],
                )
            )
        return _union_by_text(words, matches)

    @cached_property
    def _position_of(self) -> np.ndarray:
        index_by_hash = np.full(2**_HASH_BITS, -1, np.int32)
        index_by_hash[self.hashes] = np.arange(len(self.hashes))
        return index_by_hash


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. It has at most one weight per n-gram hash, so it can be broadcast at any corpus size."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        text: ColumnOrName = "text",
        label: str = "toxic",
        ngram_sizes: Sequence[int] = range(4, 11),
        c: float = 1.0,
    ) -> "ToxicityModel":
        """Fit on the rows whose label is 0 or 1, using only the text as input.

        Rows are deduplicated by text and label; otherwise the ordinary words of a heavily duplicated text would appear
        correlated with its label. Every n-gram significantly associated with the label gets a weight. The fit
        minimises ``c`` times the summed log loss plus half the squared weights. If no n-gram is selected, as with
        fewer than two classes, every text gets the smoothed positive rate, which is 0.5 for an empty table.
        """
        spark = examples.sparkSession
        columns = (sanitize_text(text), col(label).cast("int"))
        with scratch_scope(spark):
            df = store_step(
                examples.where(col(label).isin(0, 1))
                .select(*columns)
                .toDF("text", "label")
                .distinct()
            )
            n_rows, n_toxic = df.agg(count("*"), count_if(col("label") == 1)).first()
            features = _select_features(_count_ngrams(df, ngram_sizes), ngram_sizes)
            if not len(features.hashes):
                return cls(
                    features,
                    np.zeros(0),
                    math.log((n_toxic + 1) / (n_rows - n_toxic + 1)),
                )
            n_partitions = min(
                spark.sparkContext.defaultParallelism,
                math.ceil(n_rows / _MIN_ROWS_PER_TASK),
            )
            with cached(
                _vectorize(df, features).repartition(n_partitions)
            ) as vectors_df:
                lr_model = LogisticRegression(
                    regParam=1 / (c * n_rows), standardization=False
                ).fit(vectors_df)
        return cls(features, lr_model.coefficients.toArray(), lr_model.intercept)

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability of label 1 for a whole text. Null or empty text is scored by the intercept alone."""
        return map_texts(text, self.probabilities, "double")

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Compute ``score`` for one block of texts."""
        feature_indices = self.features.present(texts)
        log_odds = self.intercept + feature_indices.sums(
            (self.weights * self.features.ratios)[feature_indices.values]
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def select_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    label: str = "toxic",
    max_training_rows: int = 50_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``text`` and label of the training documents, skipping null keys and labels other than 0 and 1.

    At most ``max_training_rows`` labels are sampled, using a seeded hash of their key. This bounds the cost of the
    fit and allows a broadcast join, so no text is shuffled.
    """
    valid_df = labels.select(key, label).where(
        col(key).isNotNull() & col(label).isin(0, 1)
    )
    random_value = SeededRandom(seed, [key]).unit("examples")
    # The random values are uniform, so rows far above the expected cutoff can be filtered out before sorting.
    candidates_df = valid_df.where(
        random_value * valid_df.count() <= 2 * max_training_rows + 100
    )
    sample = (
        candidates_df.orderBy(random_value, label).limit(max_training_rows).distinct()
    )
    return (
        documents.select(key, sanitize_text(text).alias("text"))
        .join(broadcast(sample), key)
        .select("text", label)
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text: ColumnOrName = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged. Rows are scored independently."""
    return documents.where(model.score(text) < threshold)


def _iter_ngram_hashes(
    vocabulary: pa.Array, ngram_sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vocabulary indices and hashes of the vocabulary's n-grams, one chunk of characters at a time."""
    joined_words = (
        f" {' '.join(pc.utf8_lower(vocabulary).to_numpy(zero_copy_only=False))} "
    )
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32)
    n_spaces = 0
    for start in range(0, len(code_points), _CACHED_CHARACTERS):
        chunk = code_points[start : start + _CACHED_CHARACTERS + max(ngram_sizes)]
        is_space = chunk == ord(" ")
        vocab_indices = n_spaces + np.cumsum(is_space[:_CACHED_CHARACTERS]) - 1
        rolling_hash = np.ones(len(vocab_indices), np.uint64)
        within_word = np.ones(len(vocab_indices), bool)
        for size in range(1, max(ngram_sizes) + 1):
            chars = chunk[size - 1 :][: len(vocab_indices)]
            rolling_hash = rolling_hash[: len(chars)] * GOLDEN_RATIO_64 + chars
            within_word = within_word[: len(chars)]
            if size > 2:
                within_word &= ~is_space[size - 2 :][: len(chars)]
            if size in ngram_sizes:
                hashes = mix_hash(rolling_hash[within_word]) >> 64 - _HASH_BITS
                yield vocab_indices[: len(chars)][within_word], hashes.view(np.int64)
        n_spaces = vocab_indices[-1] + 1


def _union_by_text(
    words: Words, vocab_value_pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Ragged:
    """Return, for each text, the distinct values associated with the vocabulary entries of its words."""
    vocab_values = _as_sets(vocab_value_pairs, len(words.vocabulary))
    codes = words.codes.where(words.each(vocab_values.sizes > 0))
    distinct_codes = _as_sets([(codes.owners, codes.values)], len(codes))
    word_values = vocab_values.take(distinct_codes.values)
    return _as_sets(
        [(distinct_codes.owners.repeat(word_values.sizes), word_values.values)],
        len(codes),
    )


def _as_sets(chunks: Iterable[tuple[np.ndarray, np.ndarray]], n_rows: int) -> Ragged:
    packed_pairs = sorted_distinct(
        np.concatenate([row_indices << 32 | values for row_indices, values in chunks])
    )
    return Ragged(
        packed_pairs.astype(np.int32),
        packed_pairs.searchsorted(np.arange(n_rows + 1) << 32),
    )


def _count_ngrams(df: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts containing each observed n-gram ``hash``, and materialize the result."""

    def iter_increments(batches: Batches) -> Increments:
        for block in iter_text_blocks(batches, _COUNTING_BLOCK_BYTES):
            words = Words.of(block["text"])
            text_hashes = _union_by_text(
                words, _iter_ngram_hashes(words.vocabulary, ngram_sizes)
            )
            # A hash's clean and toxic counts are adjacent, so they end up in the same slice.
            yield 2 * text_hashes.values + block["label"].to_numpy().repeat(
                text_hashes.sizes
            ), 1.0

    def build_count_batch(start: int, sums: np.ndarray) -> pa.RecordBatch:
        clean, toxic = sums.reshape(-1, 2).T
        observed = np.flatnonzero(clean + toxic)
        return pa.record_batch(
            {
                "hash": start // 2 + observed,
                "clean": clean[observed],
                "toxic": toxic[observed],
            }
        )

    schema = "hash bigint, clean float, toxic float"
    return store_step(
        accumulate_slices(
            df, 2 * 2**_HASH_BITS, iter_increments, build_count_batch, schema
        )
    )


def _select_features(counts_df: DataFrame, ngram_sizes: Sequence[int]) -> NgramFeatures:
    """Select the n-grams that pass a G-test against each class's share of all counts. Only those are collected.

    Smoothing is proportional to the same shares. Add-one smoothing would bias rare n-grams toward the minority class.
    """
    totals = np.vstack(
        counts_df.agg(zeroifnull(F.sum("clean")), zeroifnull(F.sum("toxic"))).first()
    )
    if not totals.all():
        return NgramFeatures(ngram_sizes, np.zeros(0, np.int64), np.zeros(0))
    shares = (totals / totals.sum()).astype(np.float32)

    def select_significant(batches: Batches) -> Batches:
        for batch in batches:
            counts = np.stack([batch["clean"].to_numpy(), batch["toxic"].to_numpy()])
            g_statistic = 2 * (
                counts * np.log(np.maximum(counts, 1) / (shares * counts.sum(axis=0)))
            ).sum(axis=0)
            is_significant = g_statistic >= _MIN_EVIDENCE
            clean, toxic = (counts[:, is_significant] + 2 * shares) / totals
            yield pa.record_batch(
                {
                    "hash": batch["hash"].filter(is_significant),
                    "ratio": np.log(toxic / clean),
                }
            )

    selected = (
        map_batches(counts_df, select_significant, "hash bigint, ratio double")
        .toArrow()
        .sort_by("hash")
    )
    return NgramFeatures(
        ngram_sizes, selected["hash"].to_numpy(), selected["ratio"].to_numpy()
    )


def _vectorize(df: DataFrame, features: NgramFeatures) -> DataFrame:
    """Return each row's ``label``, and its ``features`` as a sparse MLlib vector."""

    def vectorize_batches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            feature_indices = features.present(block["text"])
            vectors = {
                "type": np.zeros(len(block), np.int8),
                "size": np.full(len(block), len(features.hashes), np.int32),
                "indices": pa.ListArray.from_arrays(
                    feature_indices.offsets, feature_indices.values
                ),
                "values": pa.ListArray.from_arrays(
                    feature_indices.offsets, features.ratios[feature_indices.values]
                ),
            }
            yield pa.record_batch(
                {
                    "label": block["label"],
                    "features": pa.record_batch(vectors).to_struct_array(),
                }
            )

    return map_batches(
        df,
        vectorize_batches,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )
