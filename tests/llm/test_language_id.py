"""Test language identification: held-out accuracy, rejections and edge cases."""

import random

import numpy as np
import pytest

from tests.helpers import read_parquet_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)
from vialflow.llm.language_id import LanguageModel, identify_languages
from vialflow.llm.queries import document_languages
from vialflow.llm.sampling import sample_per_class


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 150, lang), lang)
        for doc_id in range(30)
        for lang in SYLLABLES
    ]
    return documents(
        spark,
        [
            *rows,
            rows[0],
            (1, None, "aa"),
            (2, "123", "digits"),
            (None, "no language", None),
        ],
    )


@pytest.fixture(scope="module")
def model(training) -> LanguageModel:
    return LanguageModel.fit(training, texts_per_language=20)


def predict_languages(spark, model: LanguageModel, texts: list) -> list[tuple]:
    rows = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .drop("text")
        .collect()
    )
    return [(row.lang_pred, row.rejected) for row in sorted(rows)]


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(data_dir, "documents")
    }
    rows = document_languages(spark, data_dir).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )
    assert np.mean([row.rejected for row in rows]) <= 0.01


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 3000, "aa") + " " + generate_text(rng, 200_000, "bb"),
        generate_text(rng, 30, "cc").upper(),
    ]
    assert predict_languages(spark, model, texts) == [("bb", False), ("cc", False)]


def test_unknown_script_ties_and_is_rejected(spark, model):
    assert predict_languages(spark, model, ["这是一段没有学过的文字"]) == [("aa", True)]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 + 34 = ½ — _²"])
        == [("und", True)] * 4
    )


def test_handles_invalid_utf8(spark, model):
    malformed_docs = spark.sql(
        "SELECT concat('ka ri to mu na shi yo ke kari tomu', string(X'FFC3')) AS text"
    )
    assert identify_languages(malformed_docs, model).select("lang_pred").collect() == [
        ("aa",)
    ]


def test_fit_with_single_language_or_empty_input(spark, training):
    texts = [generate_text(random.Random(3), 50, "aa"), "这是一段没有学过的文字"]
    assert predict_languages(
        spark, LanguageModel.fit(training.filter("lang = 'aa'")), texts
    ) == [("aa", False), ("aa", True)]
    assert (
        predict_languages(spark, LanguageModel.fit(training.limit(0)), texts)
        == [("und", True)] * 2
    )


def test_training_is_deterministic_and_model_round_trips(
    spark, training, model, tmp_path
):
    LanguageModel.fit(training.repartition(5), texts_per_language=20).save(
        spark, f"{tmp_path}/model"
    )
    assert (
        LanguageModel.load(spark, f"{tmp_path}/model") == model
        and model.dictionaries.keys() == SYLLABLES.keys()
    )


def test_handles_edge_case_rows(spark, model):
    row = (None, generate_text(random.Random(4), 40, "bb"), "aa")
    docs = add_conflicting_columns(documents(spark, [row, row]), "score row verdict")
    predictions = identify_languages(docs, model)
    assert predictions.columns == [
        *docs.drop("score").columns,
        "lang_pred",
        "score",
        "rejected",
    ]
    assert predictions.select("lang_pred", "row").collect() == [("bb", "extra")] * 2
    assert identify_languages(docs.limit(0), model).collect() == []


def test_sample_size_is_capped_per_class(spark):
    df = spark.range(5000).selectExpr(
        "id", "if(id < 5, 'rare', if(id < 10, NULL, 'common')) AS kind"
    )
    sample, class_counts = sample_per_class(df, "kind", ["id"], 100)
    assert dict(sample.groupBy("kind").count().collect()) == {"rare": 5, "common": 100}
    assert class_counts == {"rare": 5, "common": 4990}
    with pytest.raises(ValueError, match="too many"):
        sample_per_class(df, "id", ["id"], 1)
