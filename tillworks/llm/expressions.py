"""Column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Spark regexes, whitespace means the space character and ASCII codes 9 to 13.
WORD = r"\S+"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_value_evaluated_once(df: DataFrame, value: Column) -> DataFrame:
    """Return ``value`` alongside each input row, nested in a ``row`` struct to avoid column name collisions.

    The value goes through a generator because Spark would inline a plain projection into every filter that uses it.
    """
    return df.select(
        F.struct("*").alias("row"), F.explode_outer(F.array(value)).alias("value")
    )


def join_document_rows(
    results_df: DataFrame, docs_df: DataFrame, document_key: Column
) -> DataFrame:
    """Join each result to one full ``row`` of ``docs_df``, matching ``document_key`` to its ``document`` column.

    The join key is cast to the exact stored type. Otherwise the join would add a cast and reshuffle the texts.
    """
    join_key = document_key.cast(results_df.schema["document"].dataType).alias(
        "document"
    )
    return (
        docs_df.select(join_key, F.struct("*").alias("row"))
        .dropDuplicates(["document"])
        .join(results_df, "document")
    )
