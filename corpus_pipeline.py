"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last only filter rows, preserving the input schema and values. Every stage reads
the full document text and returns an empty result for empty input.

Run it with ``spark-submit corpus_pipeline.py <input directory> <output directory>``.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpace.llm.decontamination import drop_contaminated
from roadpace.llm.jaccard_join import drop_near_duplicates
from roadpace.llm.language_id import fit_language_identifier, filter_by_language
from roadpace.llm.packing import pack_documents
from roadpace.llm.pigeonhole import SimilaritySettings
from roadpace.llm.queries import read_table
from roadpace.llm.tokens import TokenizationSettings
from roadpace.llm.toxicity import drop_toxic, fit_toxicity
from roadpace.session import build_session
from roadpace.sources.scratch import ScratchSpace, materialize

PipelineStage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, an unknown script or an ambiguous language.

    The model is trained on ``lang``. Rows with a null ``lang`` are classified like any other.
    """
    return filter_by_language(docs, fit_language_identifier(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely toxic documents using a model trained on ``labels``. Without labels, keep all."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one lowest-id row per cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, SimilaritySettings(shingle_size=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or a whole shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1024-token sequence."""
    return pack_documents(docs, TokenizationSettings())


STAGES: list[tuple[str, PipelineStage]] = [
    ("language_id", keep_identified_languages),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on ``documents``.

    Each result is materialized as Parquet in shared storage, so losing an executor recomputes at
    most one stage. Intermediate results are deleted as soon as the next one is written.
    """
    *filter_stages, (final_name, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with ScratchSpace(spark) as scratch:
        for name, stage in filter_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir), name)
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
