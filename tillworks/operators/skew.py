"""A lookup join that handles data skew by broadcasting or key salting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 2_000
ROWS_PER_SALT = 256
MAX_SALTS = 8_192


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup_df`` that has few rows per ``join_key``.

    ``lookup_df`` is broadcast if it is known to fit the session's broadcast threshold. Otherwise, hot keys
    are salted with a hash of ``salt_by`` and their lookup rows are replicated for each salt. Any other key
    accounts for less than 1/`HOT_KEYS` of the rows. Salting scans the keys of ``df`` a second time, so
    it should be materialized or cheap to recompute.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    hot_keys = F.broadcast(
        df.groupBy(F.col(join_key).alias("_hot"))
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_hot")
        .limit(HOT_KEYS)
    )
    salt_count = F.least(F.coalesce("_salts", F.lit(1)), F.lit(MAX_SALTS))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            hot_keys, F.col(join_key).eqNullSafe(F.col("_hot")), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_df = with_salt(df, F.pmod(F.xxhash64(salt_by), salt_count))
    replicated_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate fits the broadcast threshold, as for a small materialized table."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
