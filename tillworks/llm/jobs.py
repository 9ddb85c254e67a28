"""Jobs that run each operator with its production settings over a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    embedding_dedup,
    extraction,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from tillworks.llm.secret_examples import train_default_model
from tillworks.llm.tables import read_corpus_table
from tillworks.llm.vocabularies import (
    BYTE_LEVEL_BPE,
    SENTENCE_PIECES,
    get_vocabulary_path,
)
from tillworks.scratch import materialize, new_scratch_path

TOXICITY_THRESHOLD = 0.7


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document and return them with the redacted text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return secret_scan.scan_for_secrets(docs, train_default_model(docs)).withColumn(
        "n_secrets", F.size("secrets")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    record_metadata = materialize(records.drop("payload", "url"))
    return warc.with_responses(
        record_metadata, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response.page_id, NULL) AS refers_to",
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's statistics and filter result."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.evaluate_quality(docs, quality.learn_quality_rules(docs, labels))


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings linked by cosine similarity >= 0.98, and keep one per cluster."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "repeated_words"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources at 5:2:1 weights to 1.5x the corpus size, and return the sampled word count per document."""
    usage = mixing.plan_mix(read_corpus_table(spark, data_dir, "documents")).usage()
    return usage.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "document.source",
        "first_slot",
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a public vocabulary."""
    scores = token_counts.read_piece_scores(
        get_vocabulary_path(SENTENCE_PIECES, tokenizer_dir)
    )
    return token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        token_counts.UnigramModel(scores),
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its cluster, linking at Hamming distance <= 2."""
    clusters = simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the segments with a checksum of their token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    segments = packing.pack_documents(
        docs, get_vocabulary_path(BYTE_LEVEL_BPE, tokenizer_dir)
    )
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def flag_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for model evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )
