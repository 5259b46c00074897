"""Word tokenization and counting. A word is a run of characters other than ASCII whitespace."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vialflow.llm.tasks import text_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """Split the text into an ordered array of words. Null input gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.size(words(text)).cast("long")


def word_count_by_splitting(text: Column | str) -> Column:
    """Compute ``word_count`` by splitting bytes in an Arrow UDF, which is cheaper than the regex on long texts."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(value.split()) for value in texts.to_pylist()], pa.int64())

    return count(text_bytes(text))
