"""Tests for the corpus pipeline on the sample data with synthetic documents injected."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from roadpace.llm.queries import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, table, with_clashing_columns


@pytest.fixture(scope="module")
def planted_dir(spark, sample_dir, tmp_path_factory):
    """Add synthetic documents with IDs from 1,000,000: two clean, then one for each stage to drop."""
    data_dir = tmp_path_factory.mktemp("planted")
    docs_df, labels_df, benchmark_df = (
        read_table(spark, sample_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    prose_df = docs_df.join(labels_df, "doc_id").filter(
        "lang = 'en' AND quality = 1 AND n_chars > 3000"
    )
    clean_words = prose_df.filter("toxic = 0").orderBy("doc_id").first().text.split()
    toxic_words = prose_df.filter("toxic = 1").orderBy("doc_id").first().text.split()
    texts = [
        " ".join(clean_words[::-1]),
        " ".join(clean_words[::-2] * 500),
        "1234 5678",
        " ".join(toxic_words[::-1]),
        " ".join(clean_words[::-1]),
        " ".join(clean_words[:5:-1]),
        " ".join([*clean_words[::-3], benchmark_df.orderBy("item_id").first().text]),
    ]
    rows = [
        *enumerate(texts, 1_000_000),
        *(row for row in make_edge_case_rows() if row[0] != -4),
    ]
    synthetic_df = table(spark, "doc_id long, text string", rows)
    combined_df = with_clashing_columns(
        docs_df.unionByName(synthetic_df, allowMissingColumns=True)
    )
    for name, rows in {
        "documents": combined_df,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        rows.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_drops_bad_documents_and_packs_clean_ones(
    spark, planted_dir, monkeypatch
):
    original_df = read_table(spark, planted_dir, "documents")
    stage_input_counts = []

    def spy_on_stage(stage):
        def run_stage(spark, docs, data_dir):
            assert (
                docs.dtypes == original_df.dtypes
                and docs.exceptAll(original_df).isEmpty()
            )
            stage_input_counts.append(
                docs.filter("doc_id BETWEEN 1000000 AND 1000009").count()
            )
            return stage(spark, docs, data_dir)

        return run_stage

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = (
        corpus_pipeline.run(spark, planted_dir).filter("piece = 0").select("doc_id")
    )
    assert stage_input_counts == [7, 6, 5, 3, 2]
    synthetic_df = packed_df.filter(col("doc_id").between(1_000_000, 1_000_009))
    assert_same_rows(synthetic_df, [(1_000_000,), (1_000_001,)])
    assert packed_df.count() > 0.6 * original_df.count()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, planted_dir, name, stage):
    assert stage(
        spark, read_table(spark, planted_dir, "documents").limit(0), planted_dir
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("language_id", 6),
        ("toxicity", 9),
        ("near_duplicates", 8),
        ("decontamination", 9),
    ],
)
def test_stage_retains_edge_case_rows_that_pass_its_filter(
    spark, planted_dir, name, rows
):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = table(
        spark, schema, [(*row, None, None, None) for row in make_edge_case_rows()]
    )
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, planted_dir).count() == rows
    )
