"""Commodity catalog validation, change feed processing and price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import rate_code
from tillworks.operators.grouping import aggregate_by
from tillworks.operators.running import with_preceding_aggregates
from tillworks.operators.skew import lookup


def require_unique_ids(catalog: DataFrame) -> DataFrame:
    """Raise ``ValueError`` on null or duplicate catalog ids. Duplicates would fan out order lines in a join."""
    invalid_row = (
        catalog.groupBy("id").count().filter("id IS NULL OR count > 1").first()
    )
    if invalid_row is not None:
        raise ValueError(
            f"catalog ids must be unique and not null, but found id {invalid_row.id}"
        )
    return catalog


def flag_issues(catalog: DataFrame) -> DataFrame:
    """Fill null price and inventory with 0, and flag data quality issues that make an item free or unsellable."""
    return catalog.withColumn("rate_code", rate_code("currency")).selectExpr(
        "id",
        "coalesce(price, 0BD) AS price",
        "currency",
        "coalesce(inventory, 0) AS inventory",
        "rate_code",
        """concat_ws(',',
               CASE WHEN price IS NULL THEN 'null_price' END,
               CASE WHEN price <= 0 THEN 'price_not_positive' END,
               CASE WHEN rate_code IS NULL THEN 'unknown_currency' END,
               CASE WHEN inventory IS NULL THEN 'null_inventory' END,
               CASE WHEN inventory < 0 THEN 'negative_inventory' END) AS issues""",
    )


def compute_net_restock(changes: DataFrame) -> DataFrame:
    """Deduplicate the change feed by ``change_id`` and sum the units ``added`` per ``id``."""
    unique_changes = changes.dropDuplicates(["change_id"])
    return aggregate_by(
        unique_changes, [F.col("commodity_id").alias("id")], added="sum(added)"
    )


def with_edit_structs(changes: DataFrame) -> DataFrame:
    """Return changes with ``price_edit`` and ``currency_edit`` structs, whose ``max`` holds the latest value."""
    return changes.selectExpr(
        "commodity_id AS id",
        "changed_ts",
        "coalesce(added, 0) AS added",
        *(
            f"IF({name} IS NULL, NULL, struct(changed_ts, change_id, {name} AS value)) AS {name}_edit"
            for name in ("price", "currency")
        ),
    )


def build_price_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the ``price`` and ``currency`` history of each ``id``, numbered by ``version``.

    The initial catalog state has a null ``valid_from``. Changes with the same timestamp are merged,
    and changes that modify neither value do not create a new version.
    """
    merged_changes = aggregate_by(
        with_edit_structs(changes),
        ["id", F.col("changed_ts").alias("valid_from")],
        price="max(price_edit).value",
        currency="max(currency_edit).value",
    )
    states = with_preceding_aggregates(
        merged_changes.unionByName(catalog.drop("inventory"), allowMissingColumns=True),
        ["id"],
        ["valid_from"],
        earlier_states=(F.sum, "1"),
        old_price=(F.max, "IF(price IS NULL, NULL, struct(valid_from, price))"),
        old_currency=(
            F.max,
            "IF(currency IS NULL, NULL, struct(valid_from, currency))",
        ),
    )
    versions = states.filter(
        """earlier_states IS NULL
           OR price IS NOT NULL AND price IS DISTINCT FROM old_price.price
           OR currency IS NOT NULL AND currency IS DISTINCT FROM old_currency.currency"""
    ).selectExpr(
        "id",
        "valid_from",
        "coalesce(price, old_price.price) AS price",
        "coalesce(currency, old_currency.currency) AS currency",
    )
    return with_preceding_aggregates(
        versions, ["id"], ["valid_from"], earlier=(F.sum, "1")
    ).selectExpr(
        "id",
        "int(coalesce(earlier, 0) + 1) AS version",
        "valid_from",
        "price",
        "currency",
    )


def enrich_lines_asof(lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """Add the ``version``, ``price`` and ``currency`` from `build_price_history` as of each line's arrival.

    The as-of join unions lines and versions into one timeline per id. A range join would instead pair
    every line of a popular commodity with each of its many versions.
    """
    timeline = lines.selectExpr("*", "true AS is_line").unionByName(
        price_history.selectExpr(
            "id",
            "valid_from AS arrival_ts",
            "struct(version, price, currency) AS state",
        ),
        allowMissingColumns=True,
    )
    return (
        with_preceding_aggregates(
            timeline, ["id"], ["arrival_ts", "is_line", "seq"], held=(F.max, "state")
        )
        .filter("is_line")
        .selectExpr(*lines.columns, "held.*")
    )


def enrich_lines_live(
    lines: DataFrame, catalog: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the ``price``, ``currency`` and ``supply`` in effect at each line's ``service_ts``.

    ``changes`` must be deduplicated and not yet applied to ``catalog``. A commodity missing from the
    catalog is created by its first change, with stock and price defaulting to 0.
    """
    initial_state = catalog.selectExpr(
        "id", "price", "currency", "coalesce(inventory, 0) AS opening"
    )
    timeline = lookup(lines, initial_state, "id", "seq", "left").unionByName(
        with_edit_structs(changes).withColumnRenamed("changed_ts", "service_ts"),
        allowMissingColumns=True,
    )
    # Changes have a null seq, so they sort before lines with the same timestamp.
    enriched_lines = with_preceding_aggregates(
        timeline,
        ["id"],
        ["service_ts", "seq"],
        restocked=(F.sum, "added"),
        new_price=(F.max, "price_edit"),
        new_currency=(F.max, "currency_edit"),
    ).filter("seq IS NOT NULL")
    return enriched_lines.selectExpr(
        *lines.columns,
        "coalesce(new_price.value, price, 0BD) AS price",
        "coalesce(new_currency.value, currency) AS currency",
        "coalesce(opening + restocked, opening, restocked) AS supply",
    )
