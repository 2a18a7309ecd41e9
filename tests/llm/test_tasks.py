import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from cohortkit.llm.tasks import blocks, map_texts, tally
from cohortkit.llm.words import Words, shingle_hashes
from tests.llm.corpus import get_shingles, words_of
from tests.support import get_physical_plan

TEXTS = st.lists(st.text("ab \t\n\x0b\x1c é", max_size=30), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    assert [
        words.vocabulary.take(words.codes[row]).to_pylist() for row in range(len(texts))
    ] == [*map(words_of, texts)]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_hash_overlap_matches_shingle_overlap(texts, shingle_size):
    hashes = shingle_hashes(Words.of(pa.array(texts)).hashes(), shingle_size)
    last_text_hashes = set(
        shingle_hashes(Words.of(pa.array(texts[-1:])).hashes(), shingle_size).values
    )
    for row, text in enumerate(texts):
        assert len(set(hashes[row])) == len(get_shingles(text, shingle_size))
        assert len(set(hashes[row]) & last_text_hashes) == len(
            get_shingles(text, shingle_size) & get_shingles(texts[-1], shingle_size)
        )


def test_blocks_respect_byte_and_row_limits():
    assert list(blocks(np.array([4, 4, 30, 1, 9, 0]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]
    assert list(blocks(np.zeros(5000, int))) == [slice(0, 4096), slice(4096, 5000)]


def test_map_texts_evaluates_udf_once_and_sanitizes_input(spark):
    # The second text is deliberately invalid UTF-8.
    texts_df = spark.sql("VALUES ('ok'), (string(unhex('61FF'))), (null)").toDF("text")
    mapped_df = texts_df.select(
        map_texts("text", pa.array, "string").alias("same")
    ).where(length("same") < 5)
    assert sorted(row.same for row in mapped_df.collect()) == ["", "a�", "ok"]
    assert get_physical_plan(mapped_df).count(") ArrowEvalPython") == 1


def test_tally_sums_across_partitions(spark):
    def iter_increments(batches):
        for batch in batches:
            yield batch["id"].to_numpy() ** 2 % 70_001, 0.5

    expected = np.bincount(np.arange(100_000) ** 2 % 70_001, minlength=70_001) / 2
    assert np.array_equal(
        tally(spark.range(100_000, numPartitions=3), 70_001, iter_increments), expected
    )
