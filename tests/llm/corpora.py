"""Builders for small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.comparison import assert_same_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DIGITS_TO_LETTERS = str.maketrans(string.digits, "aeioubdkmn")
# Column names that the operators use internally, plus one that requires quoting.
_CLASHING_NAMES = (
    "row score overlap identified judgement spans count block shard digest label draw key page "
    "host path rule verdict part parts rank length piece offset set n_shingles component_id "
    "text_hash hash position chosen lang_pred n_tokens odd.name"
).split()


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    schema = DataType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with three partitions and extra collision-prone columns."""
    return with_clashing_columns(
        table(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names, which must not affect any operator."""
    extra_columns = (
        lit(name).alias(name) for name in _CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_columns)


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate random words from a skewed distribution in which a few are very common."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "w" + str(word_id).translate(_DIGITS_TO_LETTERS) for word_id in word_ids
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, very long and non-ASCII texts, a duplicate row and a null id."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, generate_text(99, 400_000)),
        (-5, "Ünï 🙂 CÖDE\u00a0x\x00y \u0085 İ"),
        (-6, "Twice the very same row"),
        (-6, "Twice the very same row"),
        (None, "A row without any id"),
        (2**63 - 1, "x" * 70_000),
    ]


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def load_sample_rows(spark: SparkSession, data_dir: str, *columns: str) -> list[tuple]:
    """Collect the given columns of the sample documents as tuples."""
    df = spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)
    return list(map(tuple, df.collect()))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches a DuckDB query over the corpus, on the query's columns."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert_same_rows(actual.select(*expected.columns), expected)
