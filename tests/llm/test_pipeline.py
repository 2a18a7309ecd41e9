import pytest

import corpus_pipeline
from cohortkit.llm.tables import DOCUMENTS
from cohortkit.sources.parquet import read_table, write_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, replace_words, prose
from tests.support import add_file, assert_same_rows

STAGES = dict(corpus_pipeline.STAGES)
RETAINED_EDGE_CASES_BY_STAGE = {
    "quality_rules": [
        row for row in EDGE_CASE_DOCUMENTS if len((row[1] or "").split()) >= 20
    ],
    "toxicity": EDGE_CASE_DOCUMENTS,
    "jaccard_join": list(dict.fromkeys(EDGE_CASE_DOCUMENTS)),
    "decontamination": EDGE_CASE_DOCUMENTS,
}


@pytest.mark.parametrize("name", RETAINED_EDGE_CASES_BY_STAGE)
def test_filters_handle_edge_cases_and_preserve_extra_columns(spark, sample_dir, name):
    filtered_df = STAGES[name](spark, documents(spark, EDGE_CASE_DOCUMENTS), sample_dir)
    assert filtered_df.columns == documents(spark, []).columns
    assert_same_rows(filtered_df, documents(spark, RETAINED_EDGE_CASES_BY_STAGE[name]))


def test_packing_includes_all_edge_case_documents(spark, sample_dir):
    packed_df = STAGES["packing"](
        spark, documents(spark, EDGE_CASE_DOCUMENTS), sample_dir
    )
    assert_same_rows(
        packed_df.where("piece = 0").select("doc_id"),
        [row[:1] for row in EDGE_CASE_DOCUMENTS],
    )


def write_corpus_folder(spark, output_dir, source_dir, rows):
    for name in ("labels", "benchmark"):
        write_table(
            spark.read.parquet(f"{source_dir}/{name}.parquet"), output_dir, name
        )
    add_file(output_dir, DOCUMENTS, rows)
    return str(output_dir)


def test_empty_corpus_produces_empty_output(spark, tmp_path, tiny_dir):
    assert corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, tiny_dir, [])
    ).isEmpty()


def test_pipeline_removes_duplicate_low_quality_toxic_and_contaminated_documents(
    spark, tmp_path, sample_dir
):
    benchmark_text = spark.read.parquet(f"{sample_dir}/benchmark.parquet").first().text
    # These documents, including the insults, are synthetic test data.
    synthetic_texts = [
        prose("clean", 200),
        prose("copied", 200),
        prose("copied", 200),
        replace_words(prose("copied", 200), 100),
        " ".join(f"{word}$$$" for word in prose("junk", 200).split()),
        f"{prose('toxic', 200)} stupid worthless idiot moron",
        f"{prose('leak', 200)} {benchmark_text}",
    ]
    rows = read_table(spark, sample_dir, DOCUMENTS).collect()
    rows += [
        (doc_id, text, "en", "test", len(text))
        for doc_id, text in enumerate(synthetic_texts, 10**6)
    ]
    packed_df = corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, sample_dir, rows)
    )
    packed_ids = {row.doc_id for row in packed_df.collect()}
    assert {doc_id for doc_id in packed_ids if doc_id >= 10**6} == {10**6, 10**6 + 1}
    assert 0.6 < len(packed_ids) / len(rows) < 0.85
