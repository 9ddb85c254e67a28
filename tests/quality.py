"""Accuracy checks for approximate jobs and ML models, against exact counts or held-out orders.

Each check takes a `ReferenceJobs` instance and the job's output rows, and returns the measured metric, if any.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np

from tests.by_hand import (
    DAY,
    CURRENCY_TO_RATE_CODE,
    get_order_demand,
    decode,
    group_rows,
    count_order_units,
)
from tests.compare import assert_same_rows

CUTOFF = date(2025, 3, 24)


def fraction_within_tolerance(pairs, rel_tol, abs_tol):
    is_close = [
        abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
        for estimate, exact in pairs
    ]
    return np.mean(is_close) if is_close else 1


def approx_buyers_per_commodity(reference, rows):
    lines_by_commodity = group_rows(
        ((key, o.user_id) for o in reference.valid for key, _ in o.items),
        lambda x: x[0],
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, len(lines)) for key, lines in lines_by_commodity.items()],
    )
    pairs = [(buyers, len(set(lines_by_commodity[key]))) for key, _, buyers in rows]
    assert all(buyers >= 1 for buyers, _ in pairs)
    assert (
        fraction_within_tolerance(pairs, 0.10, 2) >= 0.99
        and fraction_within_tolerance(pairs, 0.25, 5) == 1
    )
    return fraction_within_tolerance(pairs, 0.02, 0)


def approx_weekly_users(reference, rows):
    daily_orders = group_rows(
        reference.queue,
        lambda o: (
            o.day,
            o.initiator if o.initiator in CURRENCY_TO_RATE_CODE else "other",
        ),
    )
    weekly_users = {
        (day, currency): [
            o.user_id
            for lag in range(7)
            for o in daily_orders.get((day - lag * DAY, currency), [])
        ]
        for day, currency in daily_orders
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(users)) for key, users in weekly_users.items()],
    )
    pairs = [(row[3], len(set(weekly_users[row[:2]]))) for row in rows]
    assert (
        fraction_within_tolerance(pairs, 0.05, 2) >= 0.95
        and fraction_within_tolerance(pairs, 0.15, 3) == 1
    )
    return fraction_within_tolerance(pairs, 0.02, 0)


def approx_payment_quantiles(reference, rows):
    payments = group_rows(reference.past_payments, lambda row: row.initiator)
    expected = [
        (currency, p, len(group))
        for currency, group in payments.items()
        for p in (5, 25, 50, 75, 95, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for currency, quantiles in group_rows(sorted(rows), lambda row: row[0]).items():
        amounts = sorted(row.paid for row in payments[currency])
        assert [row[3] for row in quantiles] == sorted(row[3] for row in quantiles)
        for _, percentile, count, amount in quantiles:
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert any(
                abs(rank - count * percentile / 100) <= 1 + count / 1000
                for rank in ranks
            )


def approx_hot_commodities(reference, rows):
    line_counts = Counter(key for order in reference.valid for key, _ in order.items)
    total = line_counts.total()
    reported_ids = [row[0] for row in rows]
    assert len(set(reported_ids)) == len(reported_ids)
    assert {key for key, count in line_counts.items() if count >= 0.004 * total} <= set(
        reported_ids
    )
    for key, estimate, total_lines in rows:
        assert total_lines == total and line_counts[key] >= 0.002 * total
        assert abs(estimate - line_counts[key]) <= total / 1000


def predict_rejection(reference, rows):
    holdout_orders = [
        o for o in reference.with_outcome("accepted", "rejected") if o.day >= CUTOFF
    ]
    assert_same_rows(
        [row[:2] for row in rows],
        [(o.seq, o.outcome == "rejected") for o in holdout_orders],
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    neg_scores = sorted(score for _, rejected, score in rows if not rejected)
    pos_scores = [score for _, rejected, score in rows if rejected]
    if min(len(neg_scores), len(pos_scores)) < 100:
        return None
    auc = (
        np.mean(
            [
                bisect_left(neg_scores, s) + bisect_right(neg_scores, s)
                for s in pos_scores
            ]
        )
        / 2
        / len(neg_scores)
    )
    assert auc >= 0.85
    return auc


def forecast_demand(reference, rows):
    order_counts = Counter(
        (key, order.day) for order in reference.valid for key in get_order_demand(order)
    )
    forecast_keys = [
        (key, CUTOFF + days_ahead * DAY)
        for key in reference.catalog
        for days_ahead in range(7)
    ]
    assert_same_rows(
        [row[:3] for row in rows], [(*key, order_counts[key]) for key in forecast_keys]
    )
    assert all(0 <= forecast < float("inf") for *_, forecast in rows)
    total = sum(order_counts[key] for key in forecast_keys)
    if total < 2000:
        return None
    error = sum(abs(forecast - actual) for *_, actual, forecast in rows)
    naive_error = sum(
        abs(order_counts[key, day - 7 * DAY] - order_counts[key, day])
        for key, day in forecast_keys
    )
    bias = sum(forecast for *_, forecast in rows) / total
    assert error <= 0.95 * naive_error and 0.8 <= bias <= 1.2
    return error / naive_error, bias


def segment_users(reference, rows):
    as_of_date = max((order.day for order in reference.valid), default=None)
    expected = []
    for user, orders in group_rows(
        reference.valid, lambda order: order.user_id
    ).items():
        recency = as_of_date - max(order.day for order in orders)
        expected.append(
            (
                user,
                len(orders),
                sum(len(o.items) for o in orders) / len(orders),
                recency.days,
            )
        )
    assert_same_rows([row[:4] for row in rows], expected)
    distinct_features = {row[1:4] for row in rows}
    assert len({row[1:] for row in rows}) == len(distinct_features)
    assert all(0 <= row[4] <= 4 for row in rows)
    if len(distinct_features) < 50:
        return None
    features, labels = np.log1p([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(0)) / np.maximum(features.std(0), 1e-9)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    nearest_labels = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    unexplained_variance = ((features - centroids[labels]) ** 2).sum() / (
        features**2
    ).sum()
    assert unexplained_variance <= 0.4 and np.mean(nearest_labels == labels) >= 0.95
    return unexplained_variance, np.mean(nearest_labels == labels)


def recommend_commodities(reference, rows):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for order, basket in zip(reference.valid, reference.baskets):
        if basket:
            (train_items if order.day < CUTOFF else holdout_items)[
                order.user_id
            ].update(basket)
    recommendations = group_rows(sorted(rows), lambda row: row[0])
    assert recommendations.keys() <= train_items.keys()
    buyer_counts = Counter(
        key for seen_items in train_items.values() for key in seen_items
    )
    popular_items = sorted(reference.catalog, key=lambda key: (-buyer_counts[key], key))
    hits = baseline_hits = 0
    for user, seen_items in train_items.items():
        baseline = set(
            islice((key for key in popular_items if key not in seen_items), 10)
        )
        recommended_items = {key for *_, key in recommendations[user]}
        assert [rank for _, rank, _ in recommendations[user]] == list(
            range(1, len(baseline) + 1)
        )
        assert sum(
            key in reference.catalog for key in recommended_items - seen_items
        ) == len(baseline)
        hits += len(recommended_items & holdout_items[user])
        baseline_hits += len(baseline & holdout_items[user])
    if baseline_hits < 200:
        return None
    assert hits >= 1.2 * baseline_hits
    return hits / baseline_hits


def flag_unusual_orders(reference, rows):
    orders = {
        (order.seq, order.user_id, count_order_units(order))
        for order in reference.valid
    }
    assert len({row[:3] for row in rows} & orders) == len(rows)
    assert len(rows) <= 0.05 * len(orders) + 1
    return len(rows) / max(len(orders), 1), Counter(row[3] for row in rows).most_common(
        5
    )


def publish_orders(reference, rows):
    """Check topic invariants, since the partition assigned to each request id is unspecified."""
    rows = sorted(rows)
    assert [(*row[:2], row[5]) for row in rows] == [
        (order.seq, order.rid, order.arrival_ts) for order in reference.queue
    ]
    for order, (_, _, payload, *_) in zip(reference.queue, rows):
        decoded = decode(payload)
        assert (
            decoded["fault"]
            if order.fault
            else decoded == {name: getattr(order, name) for name in decoded}
        )
    by_partition = group_rows(rows, lambda row: row[3])
    by_rid = group_rows(rows, lambda row: row[1])
    assert all(
        [row[4] for row in group] == list(range(len(group)))
        for group in by_partition.values()
    )
    assert all(
        len({row[3] for row in group}) == 1
        for rid, group in by_rid.items()
        if rid is not None
    )
    assert (
        set(by_partition) == set(range(24))
        if len(by_rid) > 500
        else set(by_partition) <= set(range(24))
    )
