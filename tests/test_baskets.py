from random import Random

import numpy as np

from tests.builders import START, frame, write_tables
from tests.by_hand import ReferenceJobs
from tests.compare import assert_same_rows, collect_rows
from tillworks.operators.baskets import find_top_cooccurring_items, build_baskets
from tillworks.plans.baskets import frequent_baskets, ordered_together


def make_orders(baskets):
    return [
        (seq, None, START, "u", "RMB", 0, [(key, 1) for key in basket])
        for seq, basket in enumerate(baskets)
    ]


def test_counts_itemsets_occurring_only_or_partly_in_large_orders(spark, tmp_path):
    rng = Random(2)
    large_baskets = [[*range(100, 108), *rng.sample(range(200), 30)] for _ in range(11)]
    small_baskets = [rng.sample(range(96, 104), 3) for _ in range(40)]
    duplicate_baskets = [range(300, 340)] * 2
    data_dir = write_tables(
        tmp_path,
        queued_orders=make_orders(large_baskets + small_baskets + duplicate_baskets),
        commodity=[(key, 1, "RMB", key) for key in range(400)],
    )
    reference = ReferenceJobs(data_dir)
    assert_same_rows(
        collect_rows(ordered_together(spark, data_dir)), reference.ordered_together()
    )
    assert_same_rows(
        collect_rows(frequent_baskets(spark, data_dir)), reference.frequent_baskets()
    )


def test_very_large_orders_do_not_materialize_all_pairs(spark):
    num_items = 30_000
    orders_df = frame(
        spark,
        "queued_orders",
        make_orders([range(num_items), range(num_items - 1), [7, num_items - 1]]),
    )
    baskets = build_baskets(
        orders_df, spark.range(num_items).selectExpr("id", "1L AS inventory"), 2
    )
    assert baskets.overlaps.count() == 3
    top_items = dict(
        collect_rows(
            find_top_cooccurring_items(baskets, 2, partners=1).select("id", "other_id")
        )
    )
    assert top_items == dict.fromkeys(range(num_items), 0) | {0: 1, num_items - 1: 7}


def test_distinct_large_orders_store_only_top_k_candidate_pairs(spark):
    rng, num_items = Random(3), 3000
    large_baskets = [rng.sample(range(num_items), 600) for _ in range(30)]
    catalog_df = spark.range(num_items).selectExpr("id", "1L AS inventory")
    baskets = build_baskets(
        frame(spark, "queued_orders", make_orders(large_baskets)),
        catalog_df,
        2,
        partners=5,
    )
    assert baskets.overlaps.count() <= 6 * num_items
    incidence_matrix = np.array(
        [np.isin(range(num_items), basket) for basket in large_baskets], float
    )
    cooccurrence = incidence_matrix.T @ incidence_matrix * (1 - np.eye(num_items))
    top_k = np.argsort(-cooccurrence, axis=1, kind="stable")[:, :5]
    expected = [
        (key, rank + 1, int(other), int(cooccurrence[key, other]))
        for (key, rank), other in np.ndenumerate(top_k)
    ]
    actual_df = find_top_cooccurring_items(baskets, 2, partners=5).select(
        "id", "rank", "other_id", "together"
    )
    assert_same_rows(collect_rows(actual_df), [row for row in expected if row[3] >= 2])
