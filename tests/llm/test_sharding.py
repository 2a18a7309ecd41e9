import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import greatest, lit

from cohortkit.llm.jobs import shard_documents
from cohortkit.llm.sharding import fisher_yates, write_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, collect_sorted_rows


def assert_shards_balanced_and_contiguous(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert np.ptp([sizes[shard] for shard in range(n_shards)]) <= 1


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates(np.arange(3), rng)) for _ in range(12_000)
    )
    assert list(permutation_counts.values()) == pytest.approx([2000] * 6, rel=0.07)


def test_shard_files_store_seeded_permutation_in_slot_order(spark, tmp_path):
    def write_and_collect(name, df, seed):
        shards_df = write_shards(df, str(tmp_path / name), 7, seed, bucket_bytes=5000)
        return sorted(
            collect_sorted_rows(shards_df.select("shard", "slot", "record.id"))
        )

    assignments = write_and_collect("first", spark.range(5000), 1)
    assert (
        assignments
        == write_and_collect("again", spark.range(5000).repartition(3), 1)
        != write_and_collect("other", spark.range(5000), 2)
    )
    assert_shards_balanced_and_contiguous([row[:2] for row in assignments], 7)
    ids = [row[2] for row in assignments]
    assert sorted(ids) == list(range(5000))
    assert (
        abs(np.corrcoef(ids, range(5000))[0, 1]) < 0.05
        and abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.05
    )

    paths = sorted((tmp_path / "first" / "shards.parquet" / "shard=3").glob("part-*"))
    slots = [slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()]
    assert len(paths) > 1 and slots == list(range(len(slots)))


def test_duplicate_rows_are_distributed_across_buckets(spark, tmp_path):
    df = spark.range(3000).select(greatest("id", lit(2000)).alias("id"))
    shards_df = write_shards(df, str(tmp_path), 1, bucket_bytes=4000)
    assert_same_rows(shards_df.select("record.id"), df)
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*")) < 450
    )


def test_edge_case_rows_are_stored_unchanged(spark, tmp_path):
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    shards_df = write_shards(df, str(tmp_path / "odd"), 24)
    assert_same_rows(shards_df.select("record.*"), df)
    assert_shards_balanced_and_contiguous(
        collect_sorted_rows(shards_df.select("shard", "slot")), 24
    )
    assert write_shards(documents(spark, []), str(tmp_path / "empty"), 24).isEmpty()


def test_job_reports_every_document(spark, tiny_dir, tiny_documents):
    report_df = shard_documents(spark, tiny_dir)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in tiny_documents
    ]
    assert_same_rows(report_df.select("doc_id", "size", "text_crc32"), expected)
    assert_shards_balanced_and_contiguous(
        collect_sorted_rows(report_df.select("shard", "slot")), 24
    )
