"""Test the quality classifier: numerical correctness, held-out accuracy and edge cases."""

import random
import re
import string
import zlib

import numpy as np
import pytest

from tests.helpers import read_parquet_rows
from tests.llm.corpora import documents, generate_text, add_conflicting_columns
from vialflow.llm import byte_cnn
from vialflow.llm.quality import QualityModel, score_quality
from vialflow.llm.queries import quality_scores
from vialflow.sources.tables import read_table

LABELS_SCHEMA = "doc_id long, quality int"


def junk(text: str) -> str:
    """Corrupt the text to create a synthetic low-quality example."""
    return text.replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 60) if doc_id % 4 else junk(generate_text(rng, 60))
        for doc_id in range(60)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return documents(
        spark, [*enumerate(texts), (1, texts[1]), (None, "x")]
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training) -> QualityModel:
    return QualityModel.fit(*training, steps=100)


@pytest.fixture
def network() -> byte_cnn.NetworkWeights:
    rng = np.random.default_rng(0)
    return byte_cnn.NetworkWeights(
        *(
            weights + rng.normal(0, 0.1, weights.shape)
            for weights in byte_cnn.init_network(0)
        )
    )


def reference_probability(
    network: byte_cnn.NetworkWeights, chunks: np.ndarray
) -> float:
    hidden = []
    for chunk in chunks:
        starts = range(len(chunk) - byte_cnn.FILTER_WIDTH + 1)
        windows = [
            network.embedding[chunk[i : i + byte_cnn.FILTER_WIDTH]].ravel()
            for i in starts
        ]
        hidden.append(
            np.maximum(
                (windows @ network.filters).max(axis=0) @ network.hidden
                + network.hidden_bias,
                0,
            )
        )
    return 1 / (
        1 + np.exp(-np.mean(hidden, axis=0) @ network.output - network.output_bias[0])
    )


@pytest.mark.parametrize("length", [0, 5, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_convolution_window(length):
    text = random.Random(length).randbytes(length)
    chunks = [chunk.tobytes() for chunk in byte_cnn.chunk_text(text)]
    windows = [text[i : i + byte_cnn.FILTER_WIDTH] for i in range(length)]
    assert chunks and all(
        any(window in chunk for chunk in chunks) for window in windows
    )


def test_probability_matches_reference_implementation(network):
    text = generate_text(random.Random(2), 2000).encode()
    assert byte_cnn.predict_probability(network, text) == pytest.approx(
        reference_probability(network, byte_cnn.chunk_text(text))
    )


def test_gradients_match_finite_differences(network):
    batch = np.random.default_rng(1).integers(
        0, 256, (2, 3, byte_cnn.CHUNK_BYTES), np.uint8
    )
    labels = np.array([0, 1])

    def compute_loss() -> float:
        return -np.log(
            np.abs(
                1
                - labels
                - [reference_probability(network, chunks) for chunks in batch]
            )
        ).mean()

    for weights, gradient in zip(
        network, byte_cnn.compute_gradients(network, batch, labels)
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), weights.shape)
        loss_before = compute_loss()
        weights[index] += 1e-7
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data_dir, "labels")
    }
    rows = quality_scores(spark, data_dir).collect()
    assert len(rows) == len(read_parquet_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.93)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_model_trained_on_few_labels_generalizes_to_another_corpus(
    spark, medium_dir, data_root
):
    model = QualityModel.fit(
        *(read_table(spark, medium_dir, name) for name in ("documents", "labels"))
    )
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    positive_rates = dict(
        score_quality(docs.join(labels, "doc_id"), model)
        .groupBy("quality")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] >= 0.99 and positive_rates[0] <= 0.1


def test_learns_to_classify_random_letters_as_low_quality():
    rng = random.Random(4)
    clean = [generate_text(rng, 60) for _ in range(120)]
    # Corrupt the texts to create synthetic low-quality examples.
    corrupted = [
        re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text)
        for text in clean
    ]
    examples = (
        [byte_cnn.chunk_text(text.encode()) for text in texts[:100]]
        for texts in (corrupted, clean)
    )
    network = byte_cnn.train(*examples, steps=200, seed=0)
    assert all(
        byte_cnn.predict_probability(network, text.encode()) < 0.1
        for text in corrupted[100:]
    )
    assert all(
        byte_cnn.predict_probability(network, text.encode()) > 0.9
        for text in clean[100:]
    )


def test_scoring_does_not_truncate_long_texts(spark, model):
    clean = generate_text(random.Random(3), 100_000)
    docs = documents(spark, [(1, clean), (2, clean[:20_000] + junk(clean))])
    assert [
        row.predicted
        for row in sorted(score_quality(docs, model).drop("text").collect())
    ] == [1, 0]


def test_training_is_deterministic_and_model_round_trips(
    spark, training, model, tmp_path
):
    docs, labels = training
    QualityModel.fit(docs.repartition(5), labels, steps=100).save(
        spark, f"{tmp_path}/model"
    )
    assert all(
        map(
            np.array_equal,
            QualityModel.load(spark, f"{tmp_path}/model").network,
            model.network,
        )
    )


def test_handles_edge_case_rows(spark, model):
    texts = [(1, None), (2, ""), (None, "ka ri"), (3, "ka ri"), (3, "ka ri")]
    docs = add_conflicting_columns(documents(spark, texts), "score predicted good")
    rows = score_quality(docs, model).collect()
    assert (
        rows[0].score == rows[1].score
        and rows[2].score == rows[3].score == rows[4].score
    )
    assert all(0 <= row.score <= 1 and row.good == "extra" for row in rows)
    assert score_quality(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(1, 1), (2, 1), (2, 0)], 3 / 4)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = add_conflicting_columns(
        documents(spark, [(1, "a"), (2, None)]), "good quality"
    )
    model = QualityModel.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )
