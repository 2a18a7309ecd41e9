"""Helpers for reading tables as streams and writing streams to a sink with checkpointing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortkit.session import session_settings
from cohortkit.sources import files
from cohortkit.sources.parquet import read_table, get_table_path
from cohortkit.sources.scratch import scratch_scope
from cohortkit.sources.spec import TableSpec
from cohortkit.sources.versioned import KeyedTable

FILES_PER_BATCH = 10_000

# Per-patient state outgrows Spark's default on-heap state store. Explicit session settings override these defaults.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream with its declared schema, at most ``files_per_batch`` files per micro-batch.

    The table must pass ``read_table`` validation when the stream starts.
    """
    read_table(spark, folder, spec)
    path = get_table_path(folder, spec.name)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
        path = get_table_path(folder, f"{{{spec.name}}}")
    return (
        spark.readStream.schema(spec.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], None],
    folder: str,
    name: str,
    poll_every: str | None = None,
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_batch``, checkpointing in ``folder`` under ``name``.

    On restart, Spark replays the uncommitted batch with the same rows, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", files.join(folder, "progress", name))
    )
    writer = (
        writer.trigger(availableNow=True)
        if poll_every is None
        else writer.trigger(processingTime=poll_every)
    )
    spark = stream.sparkSession
    with session_settings(
        spark,
        {
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_SETTINGS.items()
        },
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream: DataFrame,
    key: str,
    folder: str,
    name: str,
    poll_every: str | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert a streaming aggregation into the table ``name`` by ``key`` and return the table.

    ``finish`` transforms updated aggregates into output rows. It runs outside the streaming plan, so it does not
    affect the state store and can change between runs.
    """
    table = KeyedTable(
        stream.sparkSession,
        files.join(folder, name),
        key,
        finish(stream).schema.simpleString(),
    )
    run_stream(
        stream,
        lambda updates_df: table.upsert(finish(updates_df)),
        folder,
        name,
        poll_every,
    )
    return table.read()
