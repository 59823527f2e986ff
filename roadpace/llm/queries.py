"""Predefined corpus queries over a directory of Parquet tables, each stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from roadpace.llm.decontamination import find_contamination
from roadpace.llm.jaccard_join import find_similarity_components
from roadpace.llm.language_id import fit_language_identifier, identify_languages
from roadpace.llm.language_model import fit_language_model, score_documents
from roadpace.llm.packing import pack_documents
from roadpace.llm.pigeonhole import SimilaritySettings
from roadpace.llm.token_shards import read_segments, write_token_shards
from roadpace.llm.tokens import TokenizationSettings
from roadpace.llm.toxicity import fit_toxicity, score_toxicity
from roadpace.llm.url_filter import ALLOW, BLOCK, RULES, apply_url_rules
from roadpace.sources.scratch import new_scratch_path

# The crawl's URL policy: host, path prefix, verdict, and whether the URL must match exactly.
URL_RULES = [
    ("org", "/", ALLOW, False),
    ("example.org", "/es/", BLOCK, False),
    ("example.org", "/en/1", BLOCK, False),
    ("com", "/fr/", ALLOW, False),
    ("com", "/de/", BLOCK, False),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Flag the rows in ``fold``, assigned by the CRC-32 of ``doc_id`` as a string. False for null ids."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a trigram model trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    model = fit_language_model(
        documents.filter(~is_held_out), new_scratch_path(spark, "language-model")
    )
    train_tokens = lit(model.counts.total).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page. Unmatched pages are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, RULES)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 10-gram overlap with the benchmark and summarise the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out,
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("spans").alias("n_spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1024-token sequences and return the position of each piece."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), TokenizationSettings()
    )


def written_token_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token id matrices, then read back each segment's metadata."""
    output_dir = new_scratch_path(spark, "token-shards")
    write_token_shards(
        read_table(spark, data_dir, "documents"), output_dir, TokenizationSettings()
    )
    return read_segments(spark, output_dir)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs whose 4-word shingles have a Jaccard similarity >= 0.85."""
    similarity = SimilaritySettings(shingle_size=4, threshold=0.85)
    return find_similarity_components(
        read_table(spark, data_dir, "documents"), similarity
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    identifier = fit_language_identifier(documents.filter(~is_held_out))
    return identify_languages(documents, identifier).select(
        "doc_id", is_held_out, "lang_pred", "score"
    )
