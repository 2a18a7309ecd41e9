"""Score text quality by a weighted vote of heuristic rules, rather than requiring every rule to pass."""

import logging
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sqrt, struct, try_divide

from cohortkit.functions.columns import ColumnOrName
from cohortkit.llm.label_model import LabelModel, vote
from cohortkit.llm.ragged import Ragged, concat_ranges, sorted_distinct, is_run_start
from cohortkit.llm.tasks import map_texts, store_step
from cohortkit.llm.words import Words, ngram_hashes, mix_hash

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_lines": "lines that have a word",
    "n_dup_lines": "those that equal an earlier line",
    "n_repeat_words": "words in 8-word windows that occur more than once, the first occurrence included",
    "n_distinct_words": "different words",
    "n_echo_words": "words that equal the word before them",
    "n_plain_words": "words of letters, with no more punctuation than prose has",
    "n_upper_words": "words in capitals",
    "n_stop_words": "common function words",
    "n_sentences": "words that end in a single full stop, question mark or exclamation mark",
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pour que sur un une
    al con del el es las lo los no para por se su una y
""".split()

_PLAIN_WORD = r"""^[(\["'“‘«¿¡]?[\pL\pM]+(['’-][\pL\pM]+)*[)\]"'”’»]?[.,;:!?]?["”»]?$"""
_SENTENCE_END = r"""[^.!?][.!?]["”»)]?$"""

log = logging.getLogger(__name__)


def prose_rules() -> dict[str, Column]:
    """Return the default rules as votes over the ``SIGNALS`` columns. All rules abstain on a text without words."""

    def per_word(signal: str) -> Column:
        return try_divide(signal, "n_words")

    plain_ratio, stop_word_ratio, sentence_ratio = map(
        per_word, ("n_plain_words", "n_stop_words", "n_sentences")
    )
    # Positive votes require low repetition, so a text cannot earn them just by repeating prose-like words.
    is_long = col("n_words") >= 50
    has_low_repetition = per_word("n_echo_words") < 0.2
    return {
        "plain_words": vote(
            good=has_low_repetition & (plain_ratio >= 0.85), bad=plain_ratio < 0.65
        ),
        "stop_words": vote(
            good=has_low_repetition & stop_word_ratio.between(0.1, 0.7),
            bad=is_long & (stop_word_ratio < 0.03),
        ),
        "sentences": vote(
            good=has_low_repetition & sentence_ratio.between(0.02, 0.3),
            bad=is_long & ~sentence_ratio.between(0.005, 0.5),
        ),
        "symbols": vote(bad=per_word("n_symbols") > 0.25),
        "capitals": vote(bad=per_word("n_upper_words") > 0.5),
        "word_length": vote(bad=~per_word("word_chars").between(3, 12)),
        "small_vocabulary": vote(
            bad=is_long & (col("n_distinct_words") < 2 * sqrt("n_words"))
        ),
        "repeated_lines": vote(bad=try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_passages": vote(bad=per_word("n_repeat_words") > 0.2),
        "repeated_words": vote(bad=per_word("n_echo_words") > 0.3),
    }


def assess_quality(
    documents: DataFrame,
    passthrough_col: Column,
    text: ColumnOrName = "text",
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``SIGNALS``, ``base_failed``, ``quality_probability`` and ``kept``, along with
    ``passthrough_col`` as ``carried``.

    A text fails the hard filters if it has fewer than 20 words, or over 30% of its words are in repeated n-grams. Any
    other text is kept if its quality probability is at least ``threshold``. Rules are weighted by their accuracies,
    estimated on the same rows. Texts are read once, in full, and are not shuffled.

    A null or empty text has all-zero signals and fails the hard filters. Duplicate rows are each counted and scored,
    and empty input returns no rows. Other columns of ``documents`` are ignored, regardless of their names.
    """
    signals = store_step(_compute_signals(documents, passthrough_col, text))
    votes = rules or prose_rules()
    return _apply_quality_threshold(
        signals, _estimate_quality_probability(signals, votes), threshold
    )


def drop_low_quality(
    documents: DataFrame,
    text: ColumnOrName = "text",
    rules: Mapping[str, Column] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with all columns unchanged.

    Signals are computed twice, to fit the rule weights and then to apply them, to avoid storing a copy of the corpus.
    """
    probability = _estimate_quality_probability(
        _compute_signals(documents, lit(0), text), rules or prose_rules()
    )
    return (
        _apply_quality_threshold(
            _compute_signals(documents, struct("*"), text), probability, threshold
        )
        .where("kept")
        .select("carried.*")
    )


def measure(texts: pa.Array) -> pa.Array:
    """Compute the ``SIGNALS`` for a batch of texts."""
    words = Words.of(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    non_blank_lines = lines.codes.where(
        lines.each(pc.not_equal(pc.ascii_trim_whitespace(lines.vocabulary), ""))
    )
    vocabulary = words.vocabulary
    normalised_words = pc.ascii_lower(pc.ascii_rtrim(vocabulary, ".,;:"))
    columns = {
        "n_words": words.codes.sizes,
        "word_chars": words.totals(pc.utf8_length(vocabulary)),
        "n_symbols": words.totals(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_lines": non_blank_lines.sizes,
        "n_dup_lines": non_blank_lines.sizes - _count_distinct(non_blank_lines),
        "n_repeat_words": _count_repeat_words(words.codes),
        "n_distinct_words": _count_distinct(words.codes),
        "n_echo_words": words.codes.sums(
            ~is_run_start(words.codes.owners << 32 | words.codes.values)
        ),
        "n_plain_words": words.totals(
            pc.match_substring_regex(vocabulary, _PLAIN_WORD)
        ),
        "n_upper_words": words.totals(pc.utf8_is_upper(vocabulary)),
        "n_stop_words": words.totals(
            pc.is_in(normalised_words, pa.array(STOP_WORDS, normalised_words.type))
        ),
        "n_sentences": words.totals(
            pc.match_substring_regex(vocabulary, _SENTENCE_END)
        ),
    }
    return pa.record_batch(columns).select(list(SIGNALS)).to_struct_array()


def _compute_signals(
    documents: DataFrame, passthrough_col: Column, text: ColumnOrName
) -> DataFrame:
    signals = map_texts(text, measure, ", ".join(f"{name} bigint" for name in SIGNALS))
    return documents.select(
        passthrough_col.alias("carried"), signals.alias("signals")
    ).select("carried", "signals.*")


def _estimate_quality_probability(
    signals: DataFrame, votes: Mapping[str, Column]
) -> Column:
    # Most positive votes only reflect the high base rate of good texts. A prior of 0.5 avoids double-counting it.
    model = LabelModel.fit(signals, votes, prior=0.5)
    log.info("Estimated %s", model)
    return model.probability(votes)


def _apply_quality_threshold(
    signals: DataFrame, probability: Column, threshold: float
) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | too_repetitive
    scored = signals.withColumns(
        {"base_failed": base_failed, "quality_probability": probability}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= threshold)
    )


def _count_distinct(codes: Ragged) -> np.ndarray:
    return np.bincount(
        sorted_distinct(codes.owners << 32 | codes.values) >> 32, minlength=len(codes)
    )


def _count_repeat_words(codes: Ragged) -> np.ndarray:
    """Count each text's words in repeated n-grams. Hashes include the text index to prevent matches across texts."""
    word_hashes = Ragged(
        mix_hash((codes.owners << 32 | codes.values).view(np.uint64)), codes.offsets
    )
    ngrams = ngram_hashes(word_hashes, REPEAT_WINDOW)
    order = np.argsort(ngrams.values)
    duplicate_indices = np.flatnonzero(~is_run_start(ngrams.values[order]))
    starts = concat_ranges(codes.offsets[:-1], ngrams.sizes)[
        order[np.r_[duplicate_indices - 1, duplicate_indices]]
    ]
    repeat_mask = np.zeros(len(codes.values), bool)
    for shift in range(REPEAT_WINDOW):
        repeat_mask[starts + shift] = True
    return codes.sums(repeat_mask)
