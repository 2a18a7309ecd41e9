"""Test that streams reach the same final state regardless of file arrival order or failure point."""

import math
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cohortkit.plans import stores
from cohortkit.plans.quality_sql import CONFORM_LAB_FEED
from cohortkit.sources.catalog import (
    ALC,
    CONTACTS,
    LAB_FEED,
    LABS,
    REGISTRY,
    REGISTRY_FEED,
    RISK_MODELS,
)
from cohortkit.sources.versioned import KeyedTable
from cohortkit.streaming import cohort, labs
from cohortkit.streaming.runner import read_stream, run_stream
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    fail_once,
    run_sql,
)

STREAMS = [
    (labs.stream_lab_ingest, LAB_FEED, (stores, "append_messages")),
    (labs.stream_alc_features, LABS, (KeyedTable, "upsert")),
    (labs.stream_risk_scores, LABS, (KeyedTable, "upsert")),
    (cohort.stream_monthly_contacts, CONTACTS, (KeyedTable, "upsert")),
    (cohort.stream_cohort_summary, REGISTRY_FEED, (KeyedTable, "upsert")),
]


@pytest.mark.parametrize(("job", "streamed", "last_step"), STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, job, streamed, last_step
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for spec in (REGISTRY, RISK_MODELS):
        shutil.copytree(
            Path(awkward_dir) / f"{spec.name}.parquet",
            input_dir / f"{spec.name}.parquet",
        )
    landing_dir = input_dir / f"{streamed.name}.parquet"
    landing_dir.mkdir()
    first_file, second_file, third_file = sorted(
        (Path(awkward_dir) / landing_dir.name).iterdir()
    )

    job(spark, input_dir, output_dir).collect()
    shutil.copy(third_file, landing_dir)
    assert_matches_sql(job(spark, input_dir, output_dir), job, input_dir)

    shutil.copy(first_file, landing_dir)
    fail_once(monkeypatch, *last_step)
    with pytest.raises(StreamingQueryException, match="stopped after"):
        job(spark, input_dir, output_dir)

    shutil.copy(second_file, landing_dir)
    for _ in range(2):
        assert_matches_sql(job(spark, input_dir, output_dir), job, awkward_dir)


def test_corrections_update_summary_without_rescanning_registry(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    day = datetime(2026, 1, 5)
    add_file(
        input_dir,
        REGISTRY,
        [("P1", "M", 60, day, "DC911", 0), ("P2", None, None, None, None, None)],
    )
    add_file(input_dir, REGISTRY_FEED, [])
    summary_df = cohort.stream_cohort_summary(spark, input_dir, output_dir)
    assert_same_rows(summary_df, [("M", 1, 60.0, 0.0), ("other", 1, None, None)])

    monkeypatch.delattr(stores.RegistryStore, "read")
    reports = [
        (2, day, "P2", "M", 70, day, "DC911", 1),
        (3, day, "P3", "K", 80, day, "DC911", 1),
    ]
    for batch in (reports, [*reports, (1, day, "P2", "K", 20, day, "DC911", 0)]):
        add_file(input_dir, REGISTRY_FEED, batch)
        summary_df = cohort.stream_cohort_summary(spark, input_dir, output_dir)
        assert_same_rows(summary_df, [("M", 2, 65.0, 50.0), ("K", 1, 80.0, 100.0)])


def test_rejected_messages_are_quarantined_once_with_raw_fields(
    spark, awkward_dir, tmp_path
):
    store = stores.MessageStore(spark, tmp_path, LABS)
    run_stream(
        read_stream(spark, awkward_dir, LAB_FEED, files_per_batch=1),
        store.take,
        tmp_path,
        "ingest",
    )
    quarantined = run_sql(
        tmp_path / "quarantine",
        "SELECT * EXCLUDE (sent_month) FROM lab_results_messages",
    )
    messages_query = f"SELECT DISTINCT f.*, errors FROM lab_feed f JOIN ({CONFORM_LAB_FEED}) USING (message_id)"
    assert_same_rows(
        quarantined, run_sql(awkward_dir, f"{messages_query} WHERE NOT valid")
    )


def test_new_risk_model_uses_previously_ingested_readings(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    add_file(input_dir, REGISTRY, [("P1", "K", 70, None, None, None)])
    add_file(
        input_dir,
        RISK_MODELS,
        [
            (feature, feature, 0.0, 0.0, 1.0, 1.0)
            for feature in ("value_max", "value_min")
        ],
    )
    for values, model_name in (([-2.0, 3.0], "value_max"), ([1.0], "value_min")):
        add_file(
            input_dir,
            LABS,
            [("P1", None, ALC.code, ALC.name, value, ALC.unit) for value in values],
        )
        scores_df = labs.stream_risk_scores(
            spark, input_dir, output_dir, model_name=model_name
        )
    assert_same_rows(scores_df, [("P1", 3, 1 / (1 + math.exp(2)), 0)])


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path):
    store = stores.MessageStore(spark, tmp_path / "out", LABS)
    add_file(tmp_path, LAB_FEED, [])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            labs.stream_lab_ingest,
            spark,
            tmp_path,
            tmp_path / "out",
            poll_every="200 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for message_id in (1, 2):
                message = (
                    message_id,
                    datetime(2026, 1, 5),
                    "P1",
                    "2026-01-05",
                    ALC.code,
                    ALC.name,
                    "4.5",
                    ALC.unit,
                )
                add_file(tmp_path, LAB_FEED, [message])
                query.processAllAvailable()
                assert store.read().count() == message_id
        finally:
            query.stop()
        assert future.result().count() == 2


def test_stream_restores_session_config_and_leaves_no_active_queries(spark, tiny_dir):
    original_provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    cohort.stream_monthly_contacts(spark, tiny_dir)
    assert (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass")
        == original_provider
    )
    assert not spark.streams.active
