"""Document quality classifier that uses only the raw bytes of the text as input."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.byte_cnn import (
    CHUNK_BYTES,
    NetworkWeights,
    chunk_text,
    predict_probability,
    train,
    init_network,
)
from vialflow.llm.sampling import sample_per_class
from vialflow.llm.tasks import limit_arrow_batch_size, map_rows, text_bytes

MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A trained byte-level convolutional network."""

    network: NetworkWeights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        texts_per_class: int = 2000,
        chunks_per_text: int = 16,
        steps: int = 1000,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on the ``text`` of ``docs`` using ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

        The training sample is capped at ``texts_per_class`` documents per class and ``chunks_per_text`` evenly
        spaced chunks per document (8 MB by default). Class priors are computed from all labeled documents.
        Null labels and ids are ignored. Duplicate labels are resolved by majority vote, with ties going to 1.
        If either class has no examples, every text is scored with the smoothed positive class prior.
        """
        majority_labels = (
            labels.where("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg((F.avg("quality") >= 0.5).alias("good"))
        )
        matched_labels = majority_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels, class_counts = sample_per_class(
            matched_labels, "good", ["doc_id"], texts_per_class
        )
        examples = _collect_training_chunks(docs, sampled_labels, chunks_per_text)
        has_both_classes = examples[False] and examples[True]
        network = (
            train(examples[False], examples[True], steps, seed)
            if has_both_classes
            else init_network(seed)
        )
        # Training is class-balanced, so add the prior log-odds to the bias to restore the true class distribution.
        prior_odds = (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
        return cls(
            network._replace(output_bias=network.output_bias + math.log(prior_odds))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table."""
        rows = [
            (layer, array.shape, array.ravel().tolist())
            for layer, array in self.network._asdict().items()
        ]
        spark.createDataFrame(
            rows, "layer string, shape array<int>, weights array<float>"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        rows = spark.read.parquet(path).collect()
        return cls(
            NetworkWeights(
                **{
                    layer: np.float32(weights).reshape(shape)
                    for layer, shape, weights in rows
                }
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as an empty string."""
        limit_arrow_batch_size(SparkSession.active())
        network = self.network

        @F.pandas_udf("double")
        def score_texts(texts: pd.Series) -> pd.Series:
            return pd.Series(
                [predict_probability(network, encoded_text) for encoded_text in texts],
                dtype="float64",
            )

        # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
        return score_texts.asNondeterministic()(text_bytes(text))


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``min_score``, else 0) to ``docs``.

    Existing columns with these names are overwritten. The score depends only on ``text``, which is never
    truncated, so identical texts get identical scores. Null text is treated as empty, and nulls in other columns
    have no effect. Empty input produces an empty result.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def _collect_training_chunks(
    docs: DataFrame, sampled_labels: DataFrame, chunks_per_text: int
) -> dict[bool, list[np.ndarray]]:
    def sample_chunks(doc_id: int, label: bool, text: bytes) -> Iterator[tuple]:
        chunks = chunk_text(text)
        indices = (
            np.linspace(0, len(chunks) - 1, min(chunks_per_text, len(chunks)))
            .round()
            .astype(int)
        )
        yield doc_id, label, chunks[indices].tobytes()

    # Safe to broadcast: the number of ids is bounded by the sample size.
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sampled_chunks = map_rows(
        texts.select("doc_id", "good", text_bytes("text")),
        sample_chunks,
        "doc_id long, good boolean, chunks binary",
    )
    examples = {False: [], True: []}
    for _, label, chunks in sorted(
        sampled_chunks.groupBy("doc_id", "good").agg(F.max("chunks")).collect()
    ):
        examples[label].append(np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES))
    return examples
