"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, isnull

from gamereach.llm.exact_dedup import exact_duplicate_groups
from gamereach.llm.mixing import Mix, MixConfig
from gamereach.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from gamereach.llm.packing import pack_documents
from gamereach.llm.passage_dedup import remove_repeated_passages
from gamereach.llm.quality import QualityModel, score_quality
from gamereach.llm.search import quantise, top_k
from gamereach.llm.tokenizing import tokenizer_file
from gamereach.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from gamereach.operators.ordering import add_row_number
from gamereach.runtime import repartition_small_input
from gamereach.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Assign weights 3, 1, 2 round-robin to sources sorted by code point, with nulls last."""
    sources = sources.withColumn("unnamed", isnull("source"))
    numbered = add_row_number(sources, "place", ["unnamed", "source"])
    return numbered.withColumn("weight", expr("array(3, 1, 2)[place % 3]"))


MIX_CONFIG = MixConfig(rotating_weights, budget=1.5, max_copies=2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id as kept."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group (85% Jaccard on five-word shingles)."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words from each document."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each id divisible by 20.

    Components are quantised in steps of 1/64.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 64).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using ``URL_RULES`` or a model trained on them."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the unlabelled corpus."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, QualityModel.fit(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word contribution to a 150% mix with source weights cycling 3, 1, 2."""
    return Mix.solve(_read_documents(spark, data_dir), MIX_CONFIG).report()


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in 4,096-token sequences and its token id checksum."""
    chunks = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT)
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(_read_documents(spark, data_dir))
