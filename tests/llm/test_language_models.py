import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cohortkit.llm import context_mixing, tasks, unigrams
from cohortkit.llm.context_mixing import ContextMixingModel, Contexts, Mixer
from cohortkit.llm.jobs import language_model_scores
from cohortkit.llm.unigrams import UnigramModel
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, words_of
from tests.support import assert_same_rows, get_physical_plan

TRAINING_DOCUMENTS = [(number, prose(number, 300)) for number in range(60)]
UNSEEN_TEXTS = [prose(f"unseen {number}", 200) for number in range(10)]
SMALL_CONTEXTS = Contexts(table_bits=18)


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.fit(
        documents(spark, TRAINING_DOCUMENTS), contexts=SMALL_CONTEXTS
    )


def compute_code_lengths(model, texts):
    return model.code(pa.array(texts)).field("bits").to_numpy()


def compute_unigram_scores(training_texts, rows):
    counts = Counter(
        token
        for text in training_texts
        for token in [*words_of(text, lower=True), None]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*words_of(text, lower=True), None]]
        yield doc_id, len(frequencies), sum(n > 0 for n in frequencies), sum(
            math.log10((n + 1) / total) for n in frequencies
        )


def encode_bit_by_bit(model, text):
    """Return the code length of a text in bits, using a bit-by-bit reference implementation of the model."""
    data = b"\n" * 7 + " ".join(words_of(text, lower=True)).encode() + b"\n"
    n = len(model.contexts.orders)
    gated_weights, curves = np.split(
        model.mixer.parameters.astype(float), [n * (n + 1) * 8]
    )
    gated_weights = gated_weights.reshape(n, n + 1, 8)
    curves = curves.reshape(256, -1)
    weights = np.eye(n + 1)[0]
    squared_gradients = np.full(n + 1, 1e4)
    gradient = np.zeros(n + 1)
    total_bits = 0.0
    for position in range(7, len(data)):
        counters = model.contexts.counters(
            np.array([int.from_bytes(data[position - 5 : position + 1])], np.uint64)
        )
        for bit_index in range(8):
            inputs = model.log_odds[counters[:, 0, bit_index]]
            sign = 2 * (data[position] >> 7 - bit_index & 1) - 1
            mixed = gated_weights[:, np.count_nonzero(inputs), bit_index] @ inputs
            refined = mixed + np.interp(
                mixed,
                range(-12, 13),
                curves[(256 + data[position]) >> 8 - bit_index, :25],
            )
            signed_logits = sign * np.r_[refined, inputs]
            likelihood = 1 / (1 + math.exp(-weights @ signed_logits))
            total_bits = total_bits - math.log2(likelihood)
            gradient = gradient + (1 - likelihood) * signed_logits
        if (position - 6) % 128 == 0:
            squared_gradients += gradient**2
            weights = weights + 0.03 * gradient / np.sqrt(squared_gradients)
            gradient = 0 * gradient
    return total_bits


def test_block_code_lengths_match_bitwise_reference(model):
    texts = [UNSEEN_TEXTS[0][:700], "", "ÉCOLE  École\n😀", "z" * 127, "q" * 128]
    assert compute_code_lengths(model, texts) == pytest.approx(
        [encode_bit_by_bit(model, text) for text in texts], rel=1e-4, abs=1e-3
    )


def test_next_byte_probabilities_sum_to_one(model):
    grams = np.array(
        [int.from_bytes(b"the b" + bytes([value])) for value in range(256)], np.uint64
    )
    prob_one = 1 / (
        1
        + np.exp(
            -model.mixer.predict(
                grams, model.log_odds.take(SMALL_CONTEXTS.counters(grams))
            )
        )
    )
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    assert np.where(bits, prob_one, 1 - prob_one).prod(axis=1).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_training_and_online_adaptation_reduce_code_length_on_unseen_text(
    model, monkeypatch
):
    shuffled_texts = [
        "".join(random.Random(0).sample(text, len(text))) for text in UNSEEN_TEXTS
    ]
    untrained = ContextMixingModel(
        SMALL_CONTEXTS, model.log_odds, Mixer(len(SMALL_CONTEXTS.orders))
    )
    assert (
        compute_code_lengths(model, UNSEEN_TEXTS).sum()
        < compute_code_lengths(untrained, UNSEEN_TEXTS).sum()
        < 3 * sum(map(len, UNSEEN_TEXTS))
    )
    adaptive_lengths = compute_code_lengths(model, shuffled_texts)
    assert all(adaptive_lengths > 2 * compute_code_lengths(model, UNSEEN_TEXTS))
    monkeypatch.setattr(context_mixing, "_READING_RATE", 0)
    assert all(adaptive_lengths < compute_code_lengths(model, shuffled_texts))


def test_scores_are_independent_of_partitioning_and_other_rows(spark, model):
    refitted = ContextMixingModel.fit(
        documents(spark, TRAINING_DOCUMENTS).repartition(3), contexts=SMALL_CONTEXTS
    )
    scored_df = documents(spark, EDGE_CASE_DOCUMENTS).select(
        "doc_id", refitted.score()["bits"]
    )
    assert_same_rows(
        scored_df,
        [
            (doc_id, float(compute_code_lengths(model, [text or ""])[0]))
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ],
        1e-6,
    )


def test_high_cardinality_corpus_grows_hash_table_to_limit_collisions(spark):
    def make_random_text(seed):
        """Generate a synthetic text of random letters in which nearly every n-gram is unique."""
        return "".join(
            random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=10_000)
        )

    fitted = ContextMixingModel.fit(
        documents(spark, [(n, make_random_text(n)) for n in range(55)]),
        contexts=Contexts(orders=[5]),
    )
    unseen_counters = fitted.contexts.counters(
        fitted.contexts.grams(pa.array([make_random_text("unseen")])).values
    )
    assert fitted.contexts.table_bits == 23
    assert np.mean(fitted.log_odds.take(unseen_counters) != 0) < 0.5


def test_hash_table_grows_to_max_size_and_warns_when_capped(caplog):
    assert [
        Contexts().sized_for(n).table_bits for n in (0, 2**19, 2**19 + 1, 2**21)
    ] == [22, 22, 23, 24]
    assert Contexts(max_table_bits=28).sized_for(2**23).table_bits == 26
    assert SMALL_CONTEXTS.sized_for(2**23) == SMALL_CONTEXTS and not caplog.records
    assert (
        Contexts().sized_for(2**23).table_bits == 24 and "max_table_bits" in caplog.text
    )


def test_bit_counts_are_exact_with_one_task_buffer_slot_per_counter(spark, monkeypatch):
    def tally_with_size_check(df, size, increments):
        assert size <= SMALL_CONTEXTS.n_counters
        return tasks.tally(df, size, increments)

    monkeypatch.setattr(context_mixing, "tally", tally_with_size_check)
    fitted = ContextMixingModel.fit(
        documents(spark, TRAINING_DOCUMENTS), contexts=SMALL_CONTEXTS
    )
    grams = SMALL_CONTEXTS.grams(
        pa.array([text for _, text in TRAINING_DOCUMENTS])
    ).values
    counts = np.zeros((2, SMALL_CONTEXTS.n_counters))
    np.add.at(
        counts,
        (
            np.unpackbits(grams.astype(np.uint8)[:, None], axis=1),
            SMALL_CONTEXTS.counters(grams),
        ),
        1,
    )
    assert np.allclose(
        fitted.log_odds, np.log((counts[1] + 0.2) / (counts[0] + 0.2)), atol=1e-6
    )


def test_ngram_counts_are_exact_without_shuffling_by_ngram(spark, monkeypatch):
    plans = []
    texts = [text or "" for _, text in TRAINING_DOCUMENTS + EDGE_CASE_DOCUMENTS]
    monkeypatch.setattr(
        context_mixing,
        "store_step",
        lambda df: plans.append(get_physical_plan(df)) or df,
    )
    counts_df = context_mixing._count_grams(
        documents(spark, list(enumerate(texts))).select("text").repartition(3),
        SMALL_CONTEXTS,
    )
    assert sorted(counts_df.collect()) == sorted(
        Counter(SMALL_CONTEXTS.grams(pa.array(texts)).values.tolist()).items()
    )
    assert "hashpartitioning(gram" not in plans[0]


@pytest.mark.parametrize("limit", [1, 150, math.inf])
def test_accumulate_counts_bounds_batch_size_and_preserves_totals(limit):
    blocks = np.random.default_rng(0).integers(0, 400, (30, 50), np.uint64)
    totals = Counter()
    for grams, counts in context_mixing._accumulate_counts(
        (np.unique(b, return_counts=True) for b in blocks), limit
    ):
        assert len(set(grams)) == len(grams) < limit + 50
        totals.update(dict(zip(grams.tolist(), counts.tolist())))
    assert totals == Counter(blocks.ravel().tolist())


@pytest.mark.parametrize("table_bits", [1, 20])
@pytest.mark.parametrize("n_grams, n_values", [(1, 5), (50_000, 3000), (50_000, 2**64)])
def test_dictionary_encode_handles_hash_collisions(
    monkeypatch, table_bits, n_grams, n_values
):
    monkeypatch.setattr(context_mixing, "_RECENT_GRAM_BITS", table_bits)
    grams = np.random.default_rng(0).integers(0, n_values, n_grams, np.uint64)
    distinct, codes = context_mixing._dictionary_encode(grams)
    assert np.array_equal(distinct, np.unique(grams)) and np.array_equal(
        distinct[codes], grams
    )


def test_both_models_score_in_one_python_worker(spark, model, monkeypatch):
    documents_df = documents(spark, TRAINING_DOCUMENTS[:5])
    plans = []
    baseline = UnigramModel.fit(documents_df)
    monkeypatch.setattr(
        unigrams, "store_step", lambda df: plans.append(get_physical_plan(df)) or df
    )
    baseline.score(documents_df, model.score())
    assert plans[0].count(") ArrowEvalPython") == 1


def test_models_fitted_on_empty_input_return_uniform_scores(spark):
    empty_df = documents(spark, [])
    model = ContextMixingModel.fit(empty_df, contexts=SMALL_CONTEXTS)
    baseline = UnigramModel.fit(empty_df)
    assert compute_code_lengths(model, ["", "two words"]) == pytest.approx([8, 80])
    assert_same_rows(
        baseline.score(documents(spark, [(1, "two words")]), col("doc_id")),
        [(1, 3, 0, 0.0)],
    )
    assert baseline.score(empty_df, model.score()).isEmpty()


@pytest.mark.parametrize("max_broadcast_words", [1, 300, 10**9])
def test_unigram_scores_are_independent_of_broadcast_limit(
    spark, as_if_large, max_broadcast_words
):
    training_rows = TRAINING_DOCUMENTS[:10] + EDGE_CASE_DOCUMENTS[:5]
    baseline = UnigramModel.fit(documents(spark, training_rows))
    scored_df = baseline.score(
        documents(spark, EDGE_CASE_DOCUMENTS),
        col("doc_id"),
        max_broadcast_words=max_broadcast_words,
    )
    assert_same_rows(
        scored_df,
        list(
            compute_unigram_scores(
                [text for _, text in training_rows], EDGE_CASE_DOCUMENTS
            )
        ),
    )


def test_job_excludes_held_out_rows_from_training(spark, tiny_dir, tiny_documents):
    held_out_ids = {
        doc_id
        for doc_id, _ in tiny_documents
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [
        text for doc_id, text in tiny_documents if doc_id not in held_out_ids
    ]
    scores = language_model_scores(spark, tiny_dir).toArrow()
    baseline_scores = scores.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_same_rows(
        baseline_scores, list(compute_unigram_scores(training_texts, tiny_documents))
    )

    scores = scores.to_pandas()
    assert set(scores.doc_id[scores.held_out]) == held_out_ids
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score < 0).all()
    train_median, held_out_median = scores.groupby("held_out").bits_per_byte.median()
    assert train_median < held_out_median < 3
