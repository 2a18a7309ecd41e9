"""A word-level unigram model with add-one smoothing, used as a baseline for evaluating language models.

A text is tokenized into its ASCII-lowercased words, followed by one end token.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from cohortkit.functions.columns import ColumnOrName
from cohortkit.llm.tasks import (
    Batches,
    map_batches,
    map_texts_buffered,
    store_step,
    iter_text_blocks,
    sanitize_text,
)
from cohortkit.llm.words import Words

_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class UnigramModel:
    """A fitted unigram model. ``counts`` has one row per word, and the totals include one end token per text."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, documents: DataFrame, text: ColumnOrName = "text") -> "UnigramModel":
        """Count the tokens in every row, including duplicate rows. Null text is treated as empty."""
        texts_df = documents.select(sanitize_text(text).alias("text"))
        partial_counts_df = map_batches(
            texts_df, _count_tokens, "word string, n bigint"
        )
        counts_df = store_step(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        totals = counts_df.agg(
            F.sum(when(col("word") == "", col("n"))), F.sum("n"), count("*")
        ).first()
        return cls(counts_df, *(total or 0 for total in totals))

    def score(
        self,
        documents: DataFrame,
        passthrough: Column,
        text: ColumnOrName = "text",
        max_broadcast_words: int = 2**22,
    ) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` (tokens seen in training) and ``log10_probability`` for each row.

        ``passthrough`` is returned as the ``carried`` column. A null or empty text has only its end token. A model
        fitted on an empty corpus gives every text a log probability of 0.

        At most ``max_broadcast_words`` words can have a relative frequency of 1/``max_broadcast_words`` or more, so
        the short ones among them are broadcast. All other words are joined to their counts. The limit does not affect
        the result.
        """
        is_common = (col("n") >= self.n_tokens / max_broadcast_words) & (
            octet_length("word") <= _SHORT_WORD_BYTES
        )
        common_counts = self.counts.where(is_common).toArrow()
        lookup = _CommonWords(
            common_counts["word"].combine_chunks(),
            common_counts["n"].to_numpy(),
            self.n_texts,
        )
        schema = (
            "n_tokens bigint, n_known bigint, log_counts double, rare array<string>"
        )
        partial_scores = map_texts_buffered(text, lookup.score, schema)
        scored_df = documents.select(
            passthrough.alias("carried"), partial_scores.alias("found")
        )
        indexed_df = store_step(
            scored_df.select(
                monotonically_increasing_id().alias("row"), "carried", "found.*"
            )
        )

        rare = indexed_df.select("row", explode("rare").alias("word")).join(
            self.counts.where(~is_common), "word"
        )
        sums = rare.groupBy("row").agg(
            count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
        )
        log_denominator = col("n_tokens") * log10(
            lit(self.n_tokens + self.n_distinct + 1)
        )
        return indexed_df.join(store_step(sums), "row", "left").select(
            "carried",
            "n_tokens",
            (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
            (col("log_counts") + zeroifnull("log_rare") - log_denominator).alias(
                "log10_probability"
            ),
        )


def _count_tokens(batches: Batches) -> Batches:
    """Yield word counts per block. The end token is represented by the empty string, which is never a word."""
    for block in iter_text_blocks(batches):
        words = Words.of(pc.ascii_lower(block["text"]))
        counts = np.bincount(words.codes.values, minlength=len(words.vocabulary))
        yield pa.record_batch({"word": words.vocabulary.cast(pa.string()), "n": counts})
        yield pa.record_batch({"word": [""], "n": [len(block)]})


@dataclass(frozen=True)
class _CommonWords:
    words: pa.Array
    counts: np.ndarray
    n_ends: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's totals over its common words and end token, plus a list of its remaining words."""
        words = Words.of(pc.ascii_lower(texts))
        vocab_indices = pc.index_in(self.words, words.vocabulary)
        counts = np.zeros(len(words.vocabulary), np.int64)
        counts[vocab_indices.drop_null().to_numpy()] = self.counts[
            np.asarray(vocab_indices.is_valid())
        ]
        rare_codes = words.codes.where(words.each(counts == 0))
        columns = {
            "n_tokens": words.codes.sizes + 1,
            "n_known": words.codes.sizes - rare_codes.sizes + (self.n_ends > 0),
            "log_counts": words.totals(np.log10(counts + 1))
            + np.log10(self.n_ends + 1),
            "rare": pa.ListArray.from_arrays(
                rare_codes.offsets, words.vocabulary.take(rare_codes.values)
            ),
        }
        return pa.record_batch(columns).to_struct_array()
