"""Parse exchange-rate documents and look up the version in effect at a given time."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.clock import HOUR, MICROS_PER_SECOND
from tillworks.functions.money import RATE_CODES, lookup_rate
from tillworks.functions.parsing import is_json_object, evaluate_once, parse_decimal

RATE_TYPE = "decimal(12,6)"
HOURLY_BUCKETS = 2048

# A DataFrame from `build_rate_history`, or a column from `fixed_rates` or `existing_rates`.
Rates = DataFrame | Column


def build_rate_history(docs: DataFrame) -> DataFrame:
    """Parse documents into ``valid_from`` and a ``rates`` struct, which is null if any rate is unparseable."""

    def parse_rates_as(data_type: str) -> Column:
        document = F.from_json(
            "doc", ", ".join(f"{code} {data_type}" for code in RATE_CODES)
        )
        return F.array(*(document[code] for code in RATE_CODES))

    def resolve_rate(string_value: Column, decimal_value: Column) -> Column:
        # Validate the string, since the JSON decimal parser reads "10,7" as 107. Prefer the decimal
        # for the value, since an unquoted number read as a string passes through a double.
        parsed = parse_decimal(string_value, RATE_TYPE)
        return F.when(parsed.isNotNull(), F.coalesce(decimal_value, parsed))

    rate_values = F.when(
        is_json_object("doc"),
        F.zip_with(parse_rates_as("string"), parse_rates_as(RATE_TYPE), resolve_rate),
    )
    fields_sql = ", ".join(
        f"values[{i}] AS {code}" for i, code in enumerate(RATE_CODES)
    )
    return docs.withColumn("values", evaluate_once(rate_values)).selectExpr(
        "valid_from",
        f"IF(forall(values, rate -> rate IS NOT NULL), struct({fields_sql}), NULL) AS rates",
    )


def next_usable_versions(rate_history: DataFrame) -> DataFrame:
    """Shift the history so that each complete version covers the period before its start time, ``usable_from``.

    `with_rates` over this history finds the first complete version after a row's timestamp, if there is one.
    """
    window_sql = "OVER (PARTITION BY spark_partition_id() ORDER BY valid_from)"
    sentinel_version = rate_history.sparkSession.sql(
        "SELECT TIMESTAMP '0001-01-01 00:00:00Z', NULL"
    )
    return (
        rate_history.filter("rates IS NOT NULL")
        .union(sentinel_version)
        .coalesce(1)
        .selectExpr(
            "valid_from",
            f"lead(rates) {window_sql} AS rates",
            f"lead(valid_from) {window_sql} AS usable_from",
        )
    )


def fixed_rates(rates: Mapping[str, str]) -> Column:
    """Build a constant rates struct for orders that have no rate history."""
    return F.struct(
        *(F.lit(rates[code]).cast(RATE_TYPE).alias(code) for code in RATE_CODES)
    )


def existing_rates() -> Column:
    """Reuse the existing ``rates`` column to avoid parsing and joining the history again."""
    return F.col("rates")


def with_rates(df: DataFrame, rates: Rates, at: str = "arrival_ts") -> DataFrame:
    """Add ``valid_from``, ``rates`` and ``payer_rate`` as of the timestamp column ``at``.

    An incomplete version yields null rates, with no fallback to an older version.
    """
    if isinstance(rates, Column):
        enriched = df.withColumns(
            {"valid_from": F.expr("timestamp(NULL)"), "rates": rates}
        )
    else:
        enriched = _join_asof(df, rates, at)
    return enriched.withColumn("payer_rate", lookup_rate("initiator"))


def _join_asof(df: DataFrame, rate_history: DataFrame, at: str) -> DataFrame:
    """Run an as-of join on cyclic hourly buckets, which turns the range join into an equi-join.

    Each version is replicated to the buckets its validity period overlaps, so a row is compared only with
    the few versions in its bucket. Even an open-ended period produces at most `HOURLY_BUCKETS` rows.
    """
    start_hour = _epoch_hour_sql("valid_from")
    end_hour = _epoch_hour_sql("_valid_to")
    # The rate history grows with time rather than order volume, so one task can sort it. Partitioning by
    # spark_partition_id() suppresses Spark's unpartitioned-window warning in every micro-batch.
    validity_periods = (
        rate_history.coalesce(1)
        .selectExpr(
            "*",
            "lead(valid_from) OVER (PARTITION BY spark_partition_id() ORDER BY valid_from) AS _valid_to",
        )
        .selectExpr(
            "*",
            f"explode(sequence({start_hour}, least({end_hour}, {start_hour} + {HOURLY_BUCKETS - 1}))) AS _hour",
        )
    )
    join_condition = F.expr(
        f"""pmod({_epoch_hour_sql(at)}, {HOURLY_BUCKETS}) = pmod(_hour, {HOURLY_BUCKETS})
            AND valid_from <= {at} AND (_valid_to IS NULL OR {at} < _valid_to)"""
    )
    return df.join(validity_periods, join_condition, "left").drop("_valid_to", "_hour")


def _epoch_hour_sql(timestamp_col: str) -> str:
    return f"(unix_micros({timestamp_col}) div {HOUR * MICROS_PER_SECOND})"
