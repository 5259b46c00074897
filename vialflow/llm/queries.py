"""Queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.html_extraction import extract_main_text
from vialflow.llm.jaccard_join import (
    find_similarity_components,
    with_duplicate_clusters,
)
from vialflow.llm.language_id import MIN_MARGIN, LanguageModel, identify_languages
from vialflow.llm.mixing import MAX_REPEATS, assign_cyclic_weights, plan_mix
from vialflow.llm.packing import BinConstraints, pack_items
from vialflow.llm.parity_sketches import SimilarityRule
from vialflow.llm.quality import MIN_SCORE, QualityModel, score_quality
from vialflow.llm.sampling import is_held_out
from vialflow.llm.vector_search import quantize, top_inner_products
from vialflow.llm.words import word_count_by_splitting
from vialflow.sources.tables import read_table


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using its site's template."""
    return extract_main_text(read_table(spark, data_dir, "pages")).drop("blocks")


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(docs, model, min_score).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(
    spark: SparkSession, data_dir: str, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Identify each document's language with dictionaries trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(texts, model, min_margin).drop("text")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document, assigning ``weights`` cyclically to the sorted sources."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs, assign_cyclic_weights(docs, weights), share, max_repeats, seed
    ).drop("text_hash")


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = BinConstraints.capacity,
    max_sources: int = BinConstraints.max_sources,
) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` words, with exact and near duplicates in separate sequences."""
    docs = read_table(spark, data_dir, "documents")
    size = word_count_by_splitting("text").alias("size")
    return pack_items(
        with_duplicate_clusters(docs, ["source", size]),
        BinConstraints(capacity, max_sources),
        repack=True,
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the exact top-k neighbors by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", scale).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    words: int = SimilarityRule.words,
    percent: int = SimilarityRule.percent,
) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return find_similarity_components(
        read_table(spark, data_dir, "documents"), SimilarityRule(words, percent)
    )
