"""Exact co-occurrence counts for market basket analysis that scale to very long orders.

Only short baskets are exploded into pairs, which bounds the fan-out per line. Commodities that occur in
exactly the same long baskets form an equivalence class, called a family, and are counted once. A single
huge order collapses to one family and costs no more than a scan. Family pairs are counted within tasks,
and are only shuffled or materialized if they can affect the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.grouping import top_n_per_group, aggregate_by
from tillworks.operators.skew import lookup
from tillworks.scratch import materialize

MAX_SHORT_BASKET_SIZE = 24


@dataclass(frozen=True)
class Baskets:
    """Orders as sets of item ids, with the intermediate tables needed to count item pairs.

    ``items``: each ``id`` that meets the minimum support, with its ``orders`` and ``inventory``.
    ``short`` and ``long``: one ``basket`` per distinct set of sorted ``ids``, with its order count as ``weight``.
    ``families``: the ``family`` of each id in a long basket.
    ``overlaps``: the number of long orders containing both ``family`` and ``other_family``, for relevant pairs.
    ``met_in_short``: the total count of each potentially frequent pair that occurs in a short basket.
    """

    items: DataFrame
    short: DataFrame
    long: DataFrame
    families: DataFrame
    overlaps: DataFrame
    met_in_short: DataFrame


def build_baskets(
    orders: DataFrame, catalog: DataFrame, min_support: int, partners: int | None = None
) -> Baskets:
    """Build baskets from the catalog items that occur in at least ``min_support`` orders.

    If ``partners`` is set, keep only the overlaps that could rank in an item's top ``partners``.
    """
    order_items = orders.selectExpr(
        "seq", "explode(array_distinct(order_items.id)) AS id"
    )
    items = materialize(
        aggregate_by(order_items, ["id"], orders="count(1)")
        .filter(f"orders >= {min_support}")
        .join(catalog.selectExpr("id", "coalesce(inventory, 0) AS inventory"), "id")
    )
    itemsets = aggregate_by(
        order_items.join(items, "id", "left_semi"),
        ["seq"],
        ids="sort_array(collect_list(id))",
    )
    baskets = materialize(
        aggregate_by(
            itemsets.filter("size(ids) > 1"),
            ["ids"],
            basket="min(seq)",
            weight="count(1)",
        )
    )
    short_baskets, long_baskets = (
        baskets.filter(f"size(ids) {op} {MAX_SHORT_BASKET_SIZE}") for op in ("<=", ">")
    )
    families = materialize(_group_items_by_basket_set(long_baskets))
    short_pairs = materialize(
        _find_short_basket_pairs(short_baskets, families, min_support)
    )
    overlaps = materialize(
        _count_long_basket_overlaps(
            long_baskets, families, short_pairs, min_support, partners
        )
    )
    pair_counts = short_pairs.join(
        overlaps, ["family", "other_family"], "left"
    ).selectExpr("id", "other_id", "in_short + coalesce(together, 0) AS together")
    return Baskets(
        items,
        short_baskets,
        long_baskets,
        families.drop("support"),
        overlaps,
        pair_counts,
    )


def find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the pairs ``id < other_id`` whose co-occurrence count, ``together``, is at least ``min_support``."""
    long_pairs = (
        baskets.overlaps.filter(f"together >= {min_support}")
        .join(baskets.families, "family")
        .join(baskets.families.toDF("other_id", "other_family"), "other_family")
        .filter("id < other_id")
    )
    return _merge_pair_counts(baskets.met_in_short, long_pairs).filter(
        f"together >= {min_support}"
    )


def find_top_cooccurring_items(
    baskets: Baskets, min_support: int, partners: int
) -> DataFrame:
    """Return the top ``partners`` co-occurring items per id with their ``rank``, breaking ties by lowest id.

    A pair found in no short basket can only qualify if it ranks at the top on long baskets alone.
    ``partners + 1`` of those candidates are kept, because they may include the item itself.
    """
    lowest_ids = top_n_per_group(baskets.families, "family", "id", partners + 1)
    candidates = baskets.overlaps.filter(f"together >= {min_support}").join(
        lowest_ids.selectExpr("id AS other_id", "family AS other_family"),
        "other_family",
    )
    long_pairs = (
        top_n_per_group(candidates, "family", "together DESC, other_id", partners + 1)
        .join(baskets.families, "family")
        .filter("id != other_id")
    )
    symmetric_pairs = baskets.met_in_short.filter(
        f"together >= {min_support}"
    ).selectExpr("stack(2, id, other_id, other_id, id) AS (id, other_id)", "together")
    return top_n_per_group(
        _merge_pair_counts(symmetric_pairs, long_pairs),
        "id",
        "together DESC, other_id",
        partners,
    )


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` ``items`` that occur in at least ``min_support`` ``orders``.

    Uses Apriori candidate generation (Agrawal and Srikant, VLDB 1994): itemsets grow one item at a time,
    and only when both parent itemsets are frequent and in the basket. Items are sorted by ascending
    support so that popular items do not produce long candidate lists.
    """
    item_structs = baskets.items.selectExpr(
        "id", "struct(orders, id, inventory) AS item"
    )
    pairs = materialize(
        find_frequent_pairs(baskets, min_support)
        .join(item_structs, "id")
        .join(item_structs.toDF("other_id", "other_item"), "other_id")
        .selectExpr(
            "id",
            "other_id",
            "sort_array(array(item, other_item)) AS items",
            "together AS orders",
        )
    )
    basket_items = _explode_baskets(baskets.long)
    pairs_by_rarer_item = pairs.selectExpr(
        "items[0].id AS id", "items[1].id AS other_id", "items"
    )
    long_pairs = basket_items.join(pairs_by_rarer_item, "id").join(
        basket_items.selectExpr("basket", "id AS other_id"),
        ["basket", "other_id"],
        "left_semi",
    )
    short_pairs = _explode_pairs(baskets.short, "ids", "id", "other_id").join(
        pairs, ["id", "other_id"]
    )
    occurrences = short_pairs.select("basket", "weight", "items").union(
        long_pairs.select("basket", "weight", "items")
    )

    itemsets = pairs.select("items", "orders")
    for size in range(2, max_size):
        suffixes = aggregate_by(
            occurrences,
            ["basket", "weight", F.expr(f"slice(items, 1, {size - 1}) AS stem")],
            endings=f"sort_array(collect_list(items[{size - 1}]))",
        )
        candidates = _explode_pairs(
            materialize(suffixes.filter("size(endings) > 1")), "endings", "one", "other"
        ).selectExpr("basket", "weight", "concat(stem, array(one, other)) AS items")
        frequent = materialize(
            aggregate_by(candidates, ["items"], orders="sum(weight)").filter(
                f"orders >= {min_support}"
            )
        )
        itemsets = itemsets.union(frequent)
        occurrences = candidates.join(frequent, "items", "left_semi")
    return itemsets


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr("basket", "weight", "explode(ids) AS id")


def _explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    return df.selectExpr(
        "*", f"posexplode({array_col}) AS (at, {first_col})"
    ).selectExpr(
        *(name for name in df.columns if name != array_col),
        first_col,
        f"explode(slice({array_col}, at + 2, size({array_col}))) AS {second_col}",
    )


def _group_items_by_basket_set(long_baskets: DataFrame) -> DataFrame:
    """Return each item's ``family``, identified by its lowest member id, and ``support`` in long orders.

    An item's set of baskets may be too large to collect, so it is represented by a 120-bit digest.
    """
    basket_items = _explode_baskets(long_baskets).selectExpr(
        "id", "weight", "sha2(string(basket), 256) AS digest"
    )
    xor_exprs = (
        f"bit_xor(bigint(conv(substr(digest, {start}, 15), 16, 10)))"
        for start in (1, 16)
    )
    signatures = materialize(
        aggregate_by(
            basket_items,
            ["id"],
            digest=f"struct({', '.join(xor_exprs)})",
            support="sum(weight)",
        )
    )
    return lookup(
        signatures,
        aggregate_by(signatures, ["digest"], family="min(id)"),
        "digest",
        "id",
    ).drop("digest")


def _find_short_basket_pairs(
    short_baskets: DataFrame, families: DataFrame, min_support: int
) -> DataFrame:
    """Return the short-basket pairs that could reach ``min_support`` once long baskets are counted."""
    return (
        aggregate_by(
            _explode_pairs(short_baskets, "ids", "id", "other_id"),
            ["id", "other_id"],
            in_short="sum(weight)",
        )
        .join(families, "id", "left")
        .join(
            families.toDF("other_id", "other_support", "other_family"),
            "other_id",
            "left",
        )
        .filter(
            f"in_short + least(coalesce(support, 0), coalesce(other_support, 0)) >= {min_support}"
        )
    )


def _count_long_basket_overlaps(
    long_baskets: DataFrame,
    families: DataFrame,
    short_pairs: DataFrame,
    min_support: int,
    partners: int | None,
) -> DataFrame:
    """Count family co-occurrences in long baskets using the stripes pattern.

    For each of its families, a basket emits the list of its more frequent families. Each pair is
    therefore counted once, under the rarer family, and popular families receive only short lists.
    """
    sorted_pair_expr = "sort_array(array(array(support, family), array(other_support, other_family))) AS ends"
    required_pairs = short_pairs.dropna().selectExpr(sorted_pair_expr).distinct()
    required_pairs = required_pairs.selectExpr(
        "ends[0][1] AS family",
        "array(ends[1][1]) AS others",
        "0L AS weight",
        "true AS asked",
    )
    required_families = families.filter(f"support >= {min_support}").select("family")
    required_families = required_families.union(
        required_pairs.selectExpr("explode(array_append(others, family))")
    )
    basket_families = _explode_baskets(long_baskets).join(
        families.filter("id = family").join(required_families, "family", "left_semi"),
        "id",
    )
    stripes = (
        aggregate_by(
            basket_families,
            ["basket", "weight"],
            ranked="sort_array(collect_list(struct(support, family))).family",
        )
        .selectExpr("weight", "ranked", "posexplode(ranked) AS (at, family)")
        .selectExpr("family", "slice(ranked, at + 1, size(ranked)) AS others", "weight")
    )
    family_pairs = (
        aggregate_by(stripes, ["family", "others"], weight="sum(weight)", asked="false")
        .union(required_pairs)
        .repartition("family")
        .selectExpr("family", "explode(others) AS other_family", "weight", "asked")
    )
    overlaps = (
        aggregate_by(
            family_pairs,
            ["family", "other_family"],
            together="sum(weight)",
            asked="bool_or(asked)",
        )
        .filter(f"together >= IF(asked, 1, {min_support})")
        .selectExpr("*", "explode(array_distinct(array(family, other_family))) AS side")
        .selectExpr(
            "side AS family",
            "IF(side = family, other_family, family) AS other_family",
            "together",
            "asked",
        )
    )
    if partners is not None:
        partition_by = "family, IF(asked, other_family, NULL)"
        overlaps = top_n_per_group(
            overlaps, partition_by, "together DESC, other_family", partners + 1
        )
    return overlaps.select("family", "other_family", "together")


def _merge_pair_counts(full_counts: DataFrame, long_counts: DataFrame) -> DataFrame:
    combined = full_counts.union(long_counts.select("id", "other_id", "together"))
    return aggregate_by(combined, ["id", "other_id"], together="max(together)")
