"""Training data pipeline: quality and toxicity filtering, near-deduplication, decontamination and sequence packing.

Each stage takes the session, the previous stage's output, and the corpus directory, which also contains the toxicity
labels and the benchmark. The four filters preserve all input columns, including any extra ones. Every stage accepts
null or duplicate ids and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.decontamination import drop_contaminated
from cohortkit.llm.jaccard import drop_near_duplicates
from cohortkit.llm.jobs import TOXIC_FROM, fit_toxicity_model, build_packing_layout
from cohortkit.llm.quality import drop_low_quality
from cohortkit.llm.tables import BENCHMARK, DOCUMENTS, spread
from cohortkit.llm.tasks import write_new_table
from cohortkit.llm.toxicity import drop_toxic
from cohortkit.sources.parquet import read_table
from cohortkit.sources.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows failing the weighted quality rules, including null and empty texts. Duplicates get the same result."""
    return drop_low_quality(spread(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier fitted on the corpus's labelled documents. Null text is scored as empty."""
    return drop_toxic(
        spread(docs), fit_toxicity_model(spark, sf_dir), threshold=TOXIC_FROM
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles).

    Null ids sort last, duplicate rows are kept once, and texts without words are excluded from clustering.
    """
    return drop_near_duplicates(spread(docs), shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(spread(docs), read_table(spark, sf_dir, BENCHMARK))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, one row per chunk. Null or empty text yields only the EOS token."""
    return build_packing_layout(spread(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus. Each stage writes a Parquet table named after it, which the next stage reads.

    Tables are written to ``output_dir``, a new directory. If it is omitted, they last until the application ends.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    folder = output_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_new_table(stage(spark, docs, sf_dir), folder, name)
    return docs
