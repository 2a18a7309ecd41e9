"""Scratch storage for intermediate results, using the cluster's shared checkpoint folder to survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cohortkit.errors import CohortKitError
from cohortkit.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark local property set on the submitting thread and inherited by ``map_concurrently`` worker threads.
_SCRATCH_FOLDER_KEY = "cohortkit.scratch.folder"

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise CohortKitError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cohortkit-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, deleted when its ``scratch_scope`` or the application exits."""
    scope_folder = spark.sparkContext.getLocalProperty(_SCRATCH_FOLDER_KEY)
    folder = scope_folder or files.create_unique_folder(
        spark, get_shared_folder(spark), "cohortkit-scratch", keep=False
    )
    return files.join(folder, uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. They must not be read afterwards."""
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_SCRATCH_FOLDER_KEY)
    with files.temporary_child(
        spark, get_shared_folder(spark), "cohortkit-scratch"
    ) as folder:
        sc.setLocalProperty(_SCRATCH_FOLDER_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_FOLDER_KEY, previous_folder)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in a ``scratch_scope``. Its result must be backed by an output table or already collected rows."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or create a new output folder in the shared folder if it is None."""
    if output_dir is None:
        output_dir = files.create_unique_folder(
            spark, get_shared_folder(spark), "cohortkit-output", keep=True
        )
        log.info("No output folder was given, so tables are stored in %s", output_dir)
    return str(output_dir)


def resolve_separate_output_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> str:
    """Resolve the output folder, rejecting ``input_dir`` so that input tables of the same name are not overwritten."""
    folder = resolve_output_folder(spark, output_dir)
    if files.qualify_path(spark, folder) == files.qualify_path(spark, input_dir):
        raise ValueError(
            "the output folder must not be the input folder, whose tables would be overwritten"
        )
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, so downstream plans get column pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
