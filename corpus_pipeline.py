"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import mixing, packing, quality, secret_scan, simhash
from tillworks.llm.secret_examples import train_default_model
from tillworks.llm.tables import read_corpus_table
from tillworks.llm.vocabularies import BYTE_LEVEL_BPE, get_vocabulary_path
from tillworks.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or those learned from ``labels``, including null or empty text."""
    rules = quality.learn_quality_rules(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.filter_documents_by_quality(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate documents, keeping the lowest ID per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker, preserving all rows and all other text."""
    return secret_scan.redact_secrets(docs, train_default_model(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Upsampled rows keep their ``doc_id``. Null is treated as a separate source, and documents with no
    words are dropped.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into segments of 1,024-token sequences with their token IDs."""
    return packing.pack_documents(docs, get_vocabulary_path(BYTE_LEVEL_BPE))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
