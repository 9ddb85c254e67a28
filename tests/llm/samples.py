"""Small synthetic text corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.tables import SCHEMAS

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er is on ul".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "a\x0bb\x0cc\rd e f",
    "ÉCOLE İ ß 🙂 日本語\x00x",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row value document node count size kept rule label fingerprint findings host shard payload ids".split()


def generate_text(seed, num_words, syllables=SYLLABLES):
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def table(spark, schema, rows, partitions=3):
    """Create a DataFrame from ``rows``. ``schema`` is a table name or a DDL string."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct).repartition(partitions)


def documents(spark, pairs):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(
        spark,
        "documents",
        [(id_, text, None, "web", text and len(text) or 0) for id_, text in pairs],
    )


def make_edge_case_documents():
    """Return documents covering null, empty and very long text, a duplicate row, and a null ID."""
    duplicate_doc = (900, generate_text("repeated", 40))
    null_id_doc = (None, generate_text("anonymous", 40))
    long_doc = (901, generate_text("long", 30_000))
    return [
        *enumerate(EDGE_CASE_TEXTS, 800),
        duplicate_doc,
        duplicate_doc,
        null_id_doc,
        long_doc,
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def brute_force_components(ids, has_edge):
    """Return the minimum ID in each entry's connected component. ``has_edge(i, j)`` takes indices into ``ids``."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                old_label, new_label = labels[i], labels[j]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    min_id_by_label = {}
    for label, id_ in zip(labels, ids):
        if id_ is not None:
            min_id_by_label[label] = min(id_, min_id_by_label.get(label, id_))
    return [min_id_by_label.get(label) for label in labels]
