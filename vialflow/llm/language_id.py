"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from its common words. A text is compressed with
every dictionary and assigned the language whose dictionary gives the smallest output.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.sampling import sample_per_class
from vialflow.llm.tasks import (
    limit_arrow_batch_size,
    map_groups,
    map_rows,
    sanitize_text,
)

UNDETERMINED = "und"
PREDICTION_FIELDS = ("lang_pred", "score", "rejected")
MIN_MARGIN = 0.01

COMPRESSION_LEVEL = 6
MIN_MATCH_BYTES = 4
# Compress in blocks; otherwise a long text would mostly match its own earlier content instead of the dictionary.
BLOCK_BYTES = 4096
# Without trailing padding, a block's last bytes are not matched and short blocks are not compressed at all.
BLOCK_PADDING = bytes(48)
# Maximum number of bytes that one sampled text can contribute to a dictionary.
EXAMPLE_BYTES = 4096
ASCII_NON_LETTERS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding the raw content of one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        texts_per_language: int = 1000,
        dictionary_bytes: int = 65536,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns, sampling at most ``texts_per_language`` rows per language.

        Rows with no language or no letters are ignored, and duplicate texts count once.
        """
        sample, _ = sample_per_class(
            docs.select("lang", "text"), "lang", ["text"], texts_per_language
        )
        examples = map_rows(
            sample.select("lang", sanitize_text("text")),
            _sample_words,
            "lang string, words binary",
        )

        def build_dictionary(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
            doc_freq = Counter(word for (words,) in rows for word in words.split())
            # References to the end of a dictionary are cheapest to encode, so the most frequent words go last.
            ranked_words = sorted(
                doc_freq, key=lambda word: (doc_freq[word], -len(word), word)
            )
            yield *key, b" ".join([b"", *ranked_words, b""])[-dictionary_bytes:]

        dictionary_rows = map_groups(
            examples, ["lang"], build_dictionary, "lang string, content binary"
        ).collect()
        return cls({lang: bytes(content) for lang, content in dictionary_rows})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table."""
        spark.createDataFrame(
            list(self.dictionaries.items()), "lang string, content binary"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        return cls(
            {
                lang: bytes(content)
                for lang, content in spark.read.parquet(path).collect()
            }
        )

    def verdict(self, text: Column | str, min_margin: float = MIN_MARGIN) -> Column:
        """Predict the language of the full text as a struct of ``lang_pred``, ``score`` and ``rejected``.

        ``score`` is the margin, from 0 to 1: the fraction of bytes the best dictionary saves over the runner-up.
        Texts scoring below ``min_margin`` are rejected but still report the best language; ties are broken by
        language name. A text that is null or has no letters is labeled ``und``, scores 0 and is rejected, as is
        every text if the model has no languages.
        """
        limit_arrow_batch_size(SparkSession.active())
        dictionaries = dict(self.dictionaries)

        @F.pandas_udf("lang_pred string, score double, rejected boolean")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            compressors = {
                lang: _build_compressor(content)
                for lang, content in dictionaries.items()
            }
            for texts in batches:
                yield pd.DataFrame(
                    [_predict_language(doc, compressors, min_margin) for doc in texts],
                    columns=PREDICTION_FIELDS,
                )

        # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
        return predict.asNondeterministic()(sanitize_text(text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add the ``LanguageModel.verdict`` fields to each row of ``docs``, replacing columns with the same names.

    Only ``text`` is read, so nulls in other columns and duplicate rows have no effect. Empty input yields no rows.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in PREDICTION_FIELDS
    ]
    predictions = docs.select(
        F.struct(*(f"`{name}`" for name in passthrough_cols)),
        model.verdict("text", min_margin),
    )
    return predictions.toDF("row", "verdict").select("row.*", "verdict.*")


def _words(text: str) -> list[bytes]:
    """Return lowercase words without ASCII digits or punctuation, or an empty list if the text has no letters."""
    if not any(map(str.isalpha, text)):
        return []
    return text.lower().encode().translate(ASCII_NON_LETTERS_TO_SPACE).split()


def _sample_words(lang: str, text: str) -> Iterator[tuple]:
    distinct_words = list(dict.fromkeys(_words(text)))
    if distinct_words:
        stride = 1 + sum(len(word) + 1 for word in distinct_words) // EXAMPLE_BYTES
        yield lang, b" ".join(distinct_words[::stride])[:EXAMPLE_BYTES]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=len(content),
        min_match=MIN_MATCH_BYTES,
        strategy=zstandard.STRATEGY_LAZY,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    blocks = (
        data[offset : offset + BLOCK_BYTES] + BLOCK_PADDING
        for offset in range(0, len(data), BLOCK_BYTES)
    )
    return sum(len(compressor.compress(block)) for block in blocks)


def _predict_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor], min_margin: float
) -> tuple:
    words = _words(text)
    if not words or not compressors:
        return UNDETERMINED, 0.0, True
    data = b" ".join([b"", *words, b""])
    (best_size, lang), *others = sorted(
        (_compressed_size(data, compressor), lang)
        for lang, compressor in compressors.items()
    )
    # A single-language model uses compression without a dictionary as the baseline.
    runner_up_size = (
        others[0][0] if others else _compressed_size(data, _build_compressor(b""))
    )
    margin = max(1 - best_size / runner_up_size, 0.0)
    return lang, margin, margin < min_margin
