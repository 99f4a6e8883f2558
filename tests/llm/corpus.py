"""Small test corpora and edge-case rows that every operator must handle. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import assert_same_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "123 456",
    "İ\u212a ſ 😀 日本語\u3000語",
    "\x00\x1f a\xa0b",
]
EDGE_CASE_TEXTS += ["w" * 70_000, "long text. " * 60_000]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "value",
    "size",
    "count",
    "host",
    "words",
    "spans",
    "partition",
    "component",
    "turns",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Tokenize ASCII-lowercased text into runs of letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_words(
    rng: random.Random, count: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> list[str]:
    """Generate synthetic words from random syllables."""
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns that test for name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return (
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def collect_by_doc_id(result_df: DataFrame, column: str) -> list:
    """Collect a column's values ordered by `doc_id`, and assert that the extra columns are unchanged."""
    rows = result_df.toArrow().sort_by("doc_id")
    assert all(
        set(rows[extra_column].to_pylist()) <= {"extra"}
        for extra_column in CONFLICTING_COLUMN_NAMES
    )
    return rows[column].to_pylist()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, *tables: str
) -> None:
    connection = duckdb.connect()
    for name in tables:
        connection.sql(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    assert_same_table(result_df.toArrow(), connection.sql(sql).to_arrow_table())
