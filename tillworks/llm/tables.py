"""Corpus table schemas, readers and bounded sampling for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.sources.tables import repartition_across_cores, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return repartition_across_cores(df, df.columns[0])


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, coercing text to valid UTF-8 and null text to an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by a hash of ``key``."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit("sample")), 11) / 2.0**53
    # Pre-filter to keep the final top-k small regardless of the number of partitions.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash, key).limit(limit)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for at most ``limit`` labelled documents.

    Null labels and labels with no matching document are ignored. Duplicate ids are resolved by
    taking the maximum label and the lexicographically greatest text.
    """
    matched_labels_df = (
        labels.filter(F.col(label_column).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(F.col(label_column).cast("int")) > 0).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels_df = F.broadcast(bounded_sample(matched_labels_df, "doc_id", limit))
    texts_df = select_id_and_text(docs).join(sampled_labels_df, "doc_id")
    return texts_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
