import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cohortkit.frames import create_local_df
from cohortkit.llm.jobs import toxicity_scores
from cohortkit.llm.toxicity import ToxicityModel, drop_toxic, select_training_examples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def abusive(seed, n_words):
    """Generate text containing two synthetic insults, each a fixed stem with a random suffix."""
    first_suffix, second_suffix = random.Random(seed).choices(SYLLABLES, k=2)
    return f"Grumwix{first_suffix} {prose(seed, n_words)} grumwix{second_suffix}"


def examples(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "text string, toxic int")
    )


def make_text_variants(text, label, n_rows):
    """Return labelled texts that differ only in trailing whitespace and so have identical n-grams."""
    return [(text + " " * n, label) for n in range(n_rows)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (abusive(n, 60), 1) if n % 5 == 0 else (prose(n, 60), 0) for n in range(200)
    ]
    return ToxicityModel.fit(
        examples(spark, [*rows, (None, 0), (abusive(1, 9), None), (abusive(2, 9), 2)])
    )


def test_classifies_unseen_texts_regardless_of_length(model):
    toxic_texts = [
        abusive("new", 3),
        abusive("long", 30_000),
        f"{prose('ending', 50)} GRUMWIXOTH",
    ]
    clean_texts = [prose("new", 3), prose("long", 30_000), ""]
    scores = model.probabilities(pa.array(toxic_texts + clean_texts)).to_numpy()
    assert all(scores[:3] > 0.9) and all(scores[3:] < 0.1)


def test_fit_minimizes_loss_on_features_scaled_by_log_count_ratios(spark):
    rows = (
        make_text_variants("xy", 1, 30)
        + make_text_variants("ab", 0, 50)
        + make_text_variants("xy ab ab", 0, 5)
    )
    fitted = ToxicityModel.fit(examples(spark, rows), ngram_sizes=[4])
    toxic_counts = np.array([30, 0]) + 2 / 3
    clean_counts = np.array([5, 55]) + 4 / 3
    ratios = np.log((toxic_counts / 30) / (clean_counts / 60))
    order = np.argsort(-fitted.features.ratios)
    assert fitted.features.ratios[order] == pytest.approx(ratios)

    features = np.array([["xy" in text, "ab" in text] for text, _ in rows]) * ratios
    errors = fitted.probabilities(pa.array([text for text, _ in rows])).to_numpy() - [
        label for _, label in rows
    ]
    assert [
        *(errors @ features + fitted.weights[order]),
        errors.sum(),
    ] == pytest.approx([0, 0, 0], abs=0.01)


def test_duplicates_of_long_training_text_do_not_change_held_out_scores(spark):
    rows = [
        (abusive(n, 60), 1) if n % 5 == 0 else (prose(n, 60), 0) for n in range(200)
    ]
    # The duplicated text uses a synthetic insult that does not appear in the other texts.
    duplicate_row = (f"{prose('copied', 3000)} snarblex", 1)
    held_out_texts = pa.array(
        [
            make_text(f"held out {n}", 300)
            for make_text in (abusive, prose)
            for n in range(20)
        ]
    )
    baseline_scores, scores_with_duplicates = (
        ToxicityModel.fit(examples(spark, rows + [duplicate_row] * n_copies))
        .probabilities(held_out_texts)
        .to_numpy()
        for n_copies in (1, 300)
    )
    assert all(scores_with_duplicates[:20] >= 0.7) and all(
        scores_with_duplicates[20:] < 0.7
    )
    assert scores_with_duplicates == pytest.approx(baseline_scores, abs=1e-4)


def test_all_informative_ngrams_get_nonzero_weights(spark):
    # Each synthetic single-character word has exactly one n-gram of size 3.
    words = [chr(0x4E00 + n) for n in range(6000)]
    rows = make_text_variants(" ".join(words[:3000]), 1, 20) + make_text_variants(
        " ".join(words[3000:]), 0, 20
    )
    fitted = ToxicityModel.fit(examples(spark, rows), ngram_sizes=[3])
    # Allow for a few hash collisions between n-grams.
    assert np.count_nonzero(fitted.weights) == pytest.approx(len(words), abs=20)


def test_fit_collects_only_selected_ngrams_regardless_of_partitioning(
    spark, model, as_if_large
):
    rows = [
        (abusive(n, 60), 1) if n % 5 == 0 else (prose(n, 60), 0) for n in range(200)
    ]
    repartitioned_df = examples(spark, [*rows, (None, 0)]).repartition(3)
    tracemalloc.start()
    try:
        fitted = ToxicityModel.fit(repartitioned_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Collecting the counts for all hashes would take 32 MB.
    assert peak_bytes < 8 * 2**20
    assert np.array_equal(fitted.features.hashes, model.features.hashes)
    assert np.array_equal(fitted.features.ratios, model.features.ratios)


def test_drop_toxic_preserves_edge_case_rows_without_shuffle(spark, model):
    filtered_df = drop_toxic(
        documents(
            spark, [*EDGE_CASE_DOCUMENTS, (None, abusive(7, 20)), (908, abusive(8, 20))]
        ),
        model,
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, documents(spark, EDGE_CASE_DOCUMENTS))
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 0.5), (make_text_variants("plain words", 0, 8), 0.1)],
    ids=["no rows", "one class"],
)
def test_predicts_smoothed_prior_when_a_class_is_missing(spark, rows, score):
    scores = ToxicityModel.fit(examples(spark, rows)).probabilities(
        pa.array(["", "plain words"])
    )
    assert scores.to_pylist() == pytest.approx([score, score])


def test_max_training_rows_sample_is_independent_of_partitioning(spark):
    corpus_df = documents(
        spark, [(None, "no id"), *((n, f"text {n}") for n in range(50))]
    )
    labels_df = create_local_df(
        spark,
        [(None, 1), (0, None), *((n, n % 2) for n in range(1, 40))],
        "doc_id bigint, toxic int",
    )
    assert select_training_examples(corpus_df, labels_df).count() == 39
    sampled_rows = collect_sorted_rows(
        select_training_examples(corpus_df, labels_df, max_training_rows=10)
    )
    assert len(sampled_rows) == 10
    assert sampled_rows == collect_sorted_rows(
        select_training_examples(
            corpus_df.repartition(3), labels_df.repartition(5), max_training_rows=10
        )
    )


def test_job_predicts_held_out_labels(spark, sample_dir):
    scores = toxicity_scores(spark, sample_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    assert (
        list(scores.predicted) == list(scores.score >= 0.7)
        and scores.score.between(0, 1).all()
    )
    held_out_scores = scores[scores.held_out].merge(
        spark.read.parquet(f"{sample_dir}/labels.parquet").toPandas()
    )
    false_positive_rate, recall = held_out_scores.groupby("toxic").predicted.mean()
    assert false_positive_rate < 0.02 and recall > 0.7
