"""Pipeline from raw documents to packed training sequences: ``python corpus_pipeline.py run DATA_DIR``.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the
last preserve the documents schema.
"""

from pyspark.sql import DataFrame, SparkSession

from vialflow.cli import main
from vialflow.llm.jaccard_join import drop_near_duplicates
from vialflow.llm.language_id import LanguageModel
from vialflow.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from vialflow.llm.packing import pack_documents
from vialflow.llm.quality import MIN_SCORE, QualityModel
from vialflow.llm.sampling import is_held_out
from vialflow.sources.sinks import publish
from vialflow.sources.tables import read_table
from vialflow.sources.workspace import resolve_output_dir


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the compression-based model cannot identify with confidence."""
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    return docs.filter(~model.verdict("text")["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    # Train on the raw documents, since those filtered out by earlier stages are useful negative examples.
    model = QualityModel.fit(read_table(spark, sf_dir, "documents"), labels)
    return docs.filter(model.score("text") >= MIN_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match mixing weights that cycle through 1, 2 and 3 in source order."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, placing copies of a document in separate sequences."""
    return pack_documents(docs)


PIPELINE_STAGES = [
    ("language_id", keep_clear_language),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet under ``output_dir``."""
    output_root = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = publish(stage(spark, docs, sf_dir), output_root, name)
    return docs


if __name__ == "__main__":
    main(queries={"run": run})
