import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cohortkit.frames import create_local_df
from cohortkit.llm.decontamination import (
    ItemIndex,
    ShingleWeights,
    drop_contaminated,
    find_leaks,
)
from cohortkit.llm.jobs import benchmark_leaks
from cohortkit.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    prose,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

BENCHMARK_ITEMS = [
    prose(f"item {n_words}", n_words) for n_words in (3, 5, 14, 23, 37, 59, 83, 400)
]


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


def leaks_in(texts, radius=11):
    index = ItemIndex(
        list(range(len(BENCHMARK_ITEMS))),
        pa.array(BENCHMARK_ITEMS),
        ShingleWeights(),
        5,
        0.8,
        radius,
    )
    return [
        sorted(tuple(leak.values()) for leak in leaks)
        for leaks in index.leaks(pa.array(texts)).to_pylist()
    ]


@pytest.mark.parametrize("size", [1, 2, 33, 255, 700])
def test_sliding_simhash_matches_bitwise_majority_per_window(size):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, 1200, np.uint64
    ) | np.uint64(1)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, size)
    expected = sum(
        (2 * (windows >> bit & 1).sum(axis=1) > size).astype(np.uint64) << bit
        for bit in range(64)
    )
    assert np.array_equal(SlidingSimHash(hashes, size).fingerprints(size), expected)
    assert np.array_equal(
        SlidingSimHash(hashes, size).fingerprints(size, stride=4), expected[::4]
    )


@pytest.mark.parametrize("radius", [0, 2, 3, 8, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + n % 2])
        for n in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(HammingIndex(fingerprints, radius).search(queries)) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("n_before", [0, 7, 16_380, 40_000])
def test_detects_exact_copies_of_any_length_at_any_offset(n_before):
    texts = [
        f"{prose('before', n_before)}\n{item} {prose('after', n_before % 9)}"
        for item in BENCHMARK_ITEMS
    ]
    assert leaks_in(texts) == [
        [(item_id, 1.0, n_before, len(item.split()))]
        for item_id, item in enumerate(BENCHMARK_ITEMS)
    ]


def test_fingerprints_match_exactly_for_every_item_length_and_alignment():
    items = [prose(f"size {n_words}", n_words) for n_words in range(3, 90)]
    index = ItemIndex(
        list(range(len(items))), pa.array(items), ShingleWeights(), 5, 0.8, radius=0
    )
    for n_before in range(4):
        actual = index.leaks(
            pa.array([f"{prose('before', n_before)} {' '.join(items)}", *items])
        ).to_pylist()
        item_ids = [sorted(leak["item_id"] for leak in leaks) for leaks in actual]
        assert item_ids == [
            list(range(len(items))),
            *([item_id] for item_id in range(len(items))),
        ]


def test_detects_copies_despite_case_punctuation_and_small_edits():
    reformatted = "Q: " + " -\n".join(
        f"“{word.upper()}”" for word in BENCHMARK_ITEMS[3].replace(".", "").split()
    )
    truncated = " ".join(BENCHMARK_ITEMS[4].split()[:-2])
    actual = leaks_in(
        [
            reformatted,
            f"so {replace_words(BENCHMARK_ITEMS[7], 100, 300)} ends",
            truncated,
        ]
    )
    assert actual == [
        [(3, 1.0, 1, 45)],
        [(7, pytest.approx(386 / 406), 1, 400)],
        [(4, pytest.approx(31 / 33), 0, 35)],
    ]


@pytest.mark.parametrize(
    ("n_removed", "added"), [(1, ["other"]), (0, ["extra"]), (1, [])]
)
def test_detects_edited_copies_just_above_threshold(n_removed, added):
    rng = random.Random(n_removed)
    items = []
    texts = []
    for item_id in range(400):
        items.append(prose(f"item {item_id}", rng.randrange(50, 60)))
        words = items[-1].split()
        position = rng.randrange(5, 45)
        words[position : position + n_removed] = added
        texts.append(" ".join([prose("before", 9), *words, prose("after", 9)]))
        item_shingles = get_shingles(items[-1], 5)
        window_shingles = get_shingles(
            " ".join(texts[-1].split()[9 : 9 + len(item_shingles) + 4]), 5
        )
        assert (
            0.8
            <= len(window_shingles & item_shingles)
            / len(window_shingles | item_shingles)
            < 0.85
        )
    index = ItemIndex(
        list(range(len(items))), pa.array(items), ShingleWeights(), 5, 0.8, 11
    )
    matched_ids = [
        [leak["item_id"] for leak in leaks]
        for leaks in index.leaks(pa.array(texts)).to_pylist()
    ]
    assert (
        np.mean([ids == [item_id] for item_id, ids in enumerate(matched_ids)]) >= 0.99
    )


@pytest.mark.parametrize(
    "change", ["cut start", "cut end", "cut both", "one more word", "three more words"]
)
def test_detects_copies_of_any_length_with_truncations_or_insertions(change):
    items = [prose(f"size {n_words}", n_words) for n_words in range(9, 130)]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        words = item.split()
        item_shingles = get_shingles(item, 5)
        n_trimmed = len(item_shingles) // 5
        insert_at = len(words) // 3
        edited_words = {
            "cut start": words[n_trimmed:],
            "cut end": words[:-n_trimmed],
            "cut both": words[n_trimmed // 2 :][: len(words) - n_trimmed],
            "one more word": [*words[:insert_at], "extra", *words[insert_at:]],
            "three more words": [
                *words[:insert_at],
                "some",
                "extra",
                "words",
                *words[insert_at:],
            ],
        }[change]
        edited_shingles = get_shingles(" ".join(edited_words), 5)
        if (
            similarity := len(edited_shingles & item_shingles)
            / len(edited_shingles | item_shingles)
        ) >= 0.8:
            texts.append(
                " ".join(
                    [
                        prose("before", 30),
                        "opening",
                        *edited_words,
                        "closing",
                        prose("after", 30),
                    ]
                )
            )
            expected.append(
                [(item_id, pytest.approx(similarity), 31, len(edited_words))]
            )
    index = ItemIndex(
        list(range(len(items))), pa.array(items), ShingleWeights(), 5, 0.8, 11
    )
    assert len(texts) > 70
    assert [
        [tuple(leak.values()) for leak in leaks]
        for leaks in index.leaks(pa.array(texts)).to_pylist()
    ] == expected


@pytest.mark.parametrize("size", [1, 2, 3])
def test_returns_best_matching_span_with_repeated_shingles(size):
    def count_shingles(words):
        return Counter(zip(*(words[shift:] for shift in range(size))))

    rng = random.Random(size)
    for _ in range(4):
        item, texts = rng.choices("abc", k=8), [
            rng.choices("abcd", k=rng.randrange(8, 25)) for _ in range(40)
        ]
        index = ItemIndex(
            [0], pa.array([" ".join(item)]), ShingleWeights(), size, 0.4, 63
        )
        for text, leaks in zip(
            texts, index.leaks(pa.array(map(" ".join, texts))).to_pylist()
        ):
            spans = [
                (count_shingles(text[i:j]), i, j - i)
                for i in range(len(text))
                for j in range(i + 1, len(text) + 1)
            ]
            scored_spans = [
                (
                    (counts & count_shingles(item)).total()
                    / (counts | count_shingles(item)).total(),
                    i,
                    n,
                )
                for counts, i, n in spans
            ]
            similarity, start, n_words = max(scored_spans, key=lambda span: span[0])
            expected = (
                [(0, pytest.approx(similarity), start, n_words)]
                if similarity >= 0.4
                else []
            )
            assert [tuple(leak.values()) for leak in leaks] == expected


def test_one_and_two_word_items_require_full_match():
    index = ItemIndex(
        [1, 2], pa.array(["alone", "two words"]), ShingleWeights(), 5, 0.8, 11
    )
    actual = index.leaks(
        pa.array(["not alone here", "just two words", "two", "words two"])
    ).to_pylist()
    assert [[tuple(leak.values()) for leak in leaks] for leaks in actual] == [
        [(1, 1.0, 1, 1)],
        [(2, 1.0, 1, 2)],
        [],
        [],
    ]


def test_ignores_partial_overlaps_and_matches_across_documents():
    words = BENCHMARK_ITEMS[5].split()
    texts = [
        " ".join(words[:30]),
        " ".join(words[30:]),
        " ".join(reversed(words)),
        f"{prose(1, 90)} {words[9:20]}",
    ]
    assert leaks_in(texts, radius=20) == [[]] * 4


@pytest.mark.parametrize("max_index_bytes", [2**27, 700_000])
def test_shingles_are_idf_weighted(spark, max_index_bytes):
    benchmark_df = benchmark(spark, enumerate(["it is red", "it is blue"]))
    corpus_df = documents(spark, [(1, "it is red")])
    options = {
        "shingle_words": 1,
        "threshold": 0.1,
        "radius": 63,
        "max_index_bytes": max_index_bytes,
    }
    common_weight = math.log1p(1)
    rare_weight = math.log1p(2)
    actual = find_leaks(corpus_df, benchmark_df, col("doc_id"), **options).first().leaks
    assert actual == [
        (0, 1.0, 0, 3),
        (1, pytest.approx(2 * common_weight / (2 * common_weight + rare_weight)), 0, 2),
    ]


@pytest.mark.parametrize("max_index_bytes", [2**27, 20_000])
def test_handles_edge_case_rows_and_sharded_benchmark_index(spark, max_index_bytes):
    benchmark_df = benchmark(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (2, BENCHMARK_ITEMS[2]),
            (None, BENCHMARK_ITEMS[3]),
            (20, None),
            (21, " ?! "),
        ],
    )
    contaminated_rows = [
        (
            1,
            f"{replace_words(BENCHMARK_ITEMS[7], 50)} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[2]}",
        ),
        (None, BENCHMARK_ITEMS[3]),
    ]
    corpus_df = documents(spark, EDGE_CASE_DOCUMENTS + contaminated_rows)
    leaks_df = find_leaks(
        corpus_df, benchmark_df, col("doc_id"), max_index_bytes=max_index_bytes
    )
    expected = [
        (1, [2, 7], [400, 0]),
        (None, [None, 3], [0, 0]),
        *((doc_id, [], []) for doc_id, _ in EDGE_CASE_DOCUMENTS),
    ]
    assert_same_rows(
        leaks_df.select("carried", "leaks.item_id", "leaks.first_word"), expected
    )


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    corpus_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (908, BENCHMARK_ITEMS[4])])
    benchmark_df = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert "Exchange" not in get_physical_plan(clean_df)
    assert_same_rows(clean_df, documents(spark, EDGE_CASE_DOCUMENTS))
    assert_same_rows(drop_contaminated(corpus_df, benchmark(spark, [])), corpus_df)
    assert drop_contaminated(documents(spark, []), benchmark_df).isEmpty()


def test_job_flags_sample_documents_containing_benchmark_items(
    spark, tiny_dir, tiny_documents
):
    items = [
        row.text
        for row in spark.read.parquet(f"{tiny_dir}/benchmark.parquet").collect()
    ]
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in tiny_documents
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        benchmark_leaks(spark, tiny_dir).select("doc_id", "contaminated"), expected
    )
