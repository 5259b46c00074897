"""End-to-end pipeline tests on stored documents with synthetic low-quality rows and duplicates injected."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import read_parquet_rows


def make_data_dir(target_dir, source_dir: str, rows: list[dict]) -> str:
    schema = pq.read_schema(f"{source_dir}/documents.parquet").append(
        pa.field("score", pa.string())
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), target_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{source_dir}/labels.parquet"), target_dir / "labels.parquet"
    )
    return str(target_dir)


def test_each_stage_produces_expected_output(spark, medium_dir, tmp_path):
    rows = read_parquet_rows(medium_dir, "documents")
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(medium_dir, "labels")
    }
    clean_doc = next(
        row
        for row in rows
        if labels.get(row["doc_id"]) and 2000 < row["n_chars"] < 5000
    )
    text = " ".join(reversed(clean_doc["text"].split(" ")))
    injected = {
        -1: None,
        -2: "12 34",
        -3: text.replace(" ", "### "),
        -4: text + " More.",
        -5: text,
        -6: text,
    }
    rows += [
        {"doc_id": doc_id, "text": content, "source": "new"}
        for doc_id, content in injected.items()
    ]
    data_dir = make_data_dir(tmp_path, medium_dir, [*rows, rows[-1]])
    packed = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    ids_by_stage = [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]
    injected_by_stage = [
        sorted(doc_id for doc_id in ids.elements() if doc_id < 0)
        for ids in ids_by_stage
    ]
    assert injected_by_stage == [
        [-6, -6, -5, -4, -3],
        [-6, -6, -5, -4],
        [-6],
        [-6, -6, -6],
    ]
    retained_by_label = Counter(
        label for doc_id, label in labels.items() if doc_id in ids_by_stage[1]
    )
    total_by_label = Counter(labels.values())
    assert (
        retained_by_label[1] >= 0.98 * total_by_label[1]
        and retained_by_label[0] <= 0.1 * total_by_label[0]
    )
    assert (
        ids_by_stage[3].keys()
        < ids_by_stage[2].keys()
        < ids_by_stage[1].keys()
        < ids_by_stage[0].keys()
    )
    assert (
        Counter(piece.doc_id for piece in packed if piece.piece_start == 0)
        == ids_by_stage[3]
    )
    assert len({(piece.doc_id, piece.bin_id) for piece in packed}) == len(packed)


def test_empty_input_produces_no_sequences(spark, small_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, make_data_dir(tmp_path, small_dir, [])).collect()
        == []
    )
