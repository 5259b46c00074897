"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from vialflow.catalog import Query, get_reference_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka ri to mu na shi yo ke".split(),
    "bb": "sch ung ein ver ach keit pf ü".split(),
    "cc": "ло ви на сто про ка ми ть".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` synthetic words with random punctuation and line breaks."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame, padding missing trailing columns with nulls."""
    return spark.createDataFrame(
        [(*row, None, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("extra")))


def assert_matches_reference_sql(
    spark: SparkSession, query: Query, data_dir: str, table_name: str
) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    result = query(spark, data_dir)
    expected = connection.sql(get_reference_sql(query))
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())
