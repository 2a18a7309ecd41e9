"""Table specs and readers for a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.joins import estimated_bytes
from cohortkit.sources.parquet import read_table
from cohortkit.sources.spec import Field, TableSpec

_SMALL_BYTES_PER_CORE = 8 * 2**20
_MIN_BYTES_PER_TASK = 2**20


def _table(name: str, **columns: str) -> TableSpec:
    return TableSpec(
        name,
        tuple(
            Field(column, dtype, required=False) for column, dtype in columns.items()
        ),
    )


DOCUMENTS = _table(
    "documents",
    doc_id="bigint",
    text="string",
    lang="string",
    source="string",
    n_chars="bigint",
)
LABELS = _table("labels", doc_id="bigint", toxic="bigint")
BENCHMARK = _table("benchmark", item_id="bigint", text="string")
PAGES = _table("pages", page_id="bigint", url="string", html="string")
CONVERSATIONS = _table(
    "conversations", conv_id="bigint", turn="bigint", role="string", text="string"
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it if needed for CPU-intensive processing."""
    return spread(read_table(spark, folder, DOCUMENTS))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files to use idle cores. Large tables have enough splits and are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(df)
    n_partitions = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    needs_repartition = (
        n_bytes <= n_cores * _SMALL_BYTES_PER_CORE
        and len(df.inputFiles()) < n_partitions
    )
    return df.repartition(n_partitions) if needs_repartition else df
