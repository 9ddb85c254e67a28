"""Pure-Python reference implementations that compute the expected output of every exact job.

This module shares no code with the library. Orders are settled row by row using exact fractions, and
each report directly implements its definition. Reports produce tuples in the job's column order.
"""

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from copy import copy
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise, permutations
from types import SimpleNamespace as Record

import pyarrow.parquet as pq
from numpy import float32

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
QUOTED_CURRENCIES = ("RMB", "USD", "JPY", "EUR")
CURRENCY_TO_RATE_CODE = {
    "RMB": "RMB",
    "CNY": "RMB",
    "USD": "USD",
    "JPY": "JPY",
    "EUR": "EUR",
}
OUTCOMES = ("accepted", "rejected", "error")
DAY = timedelta(days=1)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def to_epoch_millis(ts):
    return (ts - EPOCH) // timedelta(milliseconds=1)


def floor_timestamp(ts, **interval):
    return ts - (ts - EPOCH) % timedelta(**interval)


def round_half_up(value, scale):
    factor = 10**scale
    return Fraction(math.floor(abs(value) * factor + Fraction(1, 2)), factor) * (
        -1 if value < 0 else 1
    )


def parse_decimal(text, precision, scale):
    if not isinstance(text, str) or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ):
        return None
    value = round_half_up(Fraction(Decimal(text)), scale)
    return value if abs(value) < 10 ** (precision - scale) else None


def parse_integer(value):
    if (
        isinstance(value, str)
        and re.fullmatch("-?[0-9]+", value)
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    return None


def parse_json_object(text):
    try:
        value = json.loads(text, parse_int=str, parse_float=str)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_result_id(text):
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def get_item_error(items):
    if any(commodity_id is None for commodity_id, _ in items):
        return "bad_item_id"
    if any(quantity is None or not 0 <= quantity < 2**31 for _, quantity in items):
        return "bad_quantity"
    return None


def decode(payload):
    empty_order = {"user_id": None, "initiator": None, "order_time": None, "items": []}
    parsed = parse_json_object(payload)
    if parsed is None:
        return empty_order | {"fault": "malformed"}
    header = [
        parsed.get("user_id"),
        parsed.get("initiator"),
        parse_integer(parsed.get("time")),
    ]
    lines = parsed.get("items")
    if (
        None in header
        or not isinstance(lines, list)
        or not all(
            isinstance(x, dict) and None not in (x.get("id"), x.get("number"))
            for x in lines
        )
    ):
        return empty_order | {"fault": "missing_field"}
    items = [
        (parse_integer(line["id"]), parse_integer(line["number"])) for line in lines
    ]
    error = get_item_error(items)
    return (empty_order if error else dict(zip(empty_order, [*header, items]))) | {
        "fault": error
    }


def get_order_demand(order):
    demand = defaultdict(int)
    for commodity_id, quantity in order.items:
        demand[commodity_id] += quantity
    return demand


def count_order_units(order):
    return sum(quantity for _, quantity in order.items)


def count_outcomes(orders):
    return [sum(order.outcome == outcome for order in orders) for outcome in OUTCOMES]


def lookup_rate(rates, currency):
    return None if rates is None else rates.get(CURRENCY_TO_RATE_CODE.get(currency), 0)


def line_value(quantity, entry, rates):
    if entry is None or rates is None:
        return None
    return quantity * (entry.price or 0) * lookup_rate(rates, entry.currency)


def apply_change(catalog, change, default_price):
    default_entry = Record(price=default_price, currency=None, inventory=0)
    entry = catalog.setdefault(change.commodity_id, default_entry)
    entry.inventory += change.added or 0
    entry.price = entry.price if change.price is None else change.price
    entry.currency = entry.currency if change.currency is None else change.currency


def serve(orders, catalog, get_rates, changes=()):
    """Settle orders sequentially, deducting stock from ``catalog`` in place, and return annotated copies."""
    pending_changes = list(reversed(changes))
    settled = []
    for order in map(copy, orders):
        settled.append(order)
        while pending_changes and pending_changes[-1].changed_ts <= order.service_ts:
            apply_change(catalog, pending_changes.pop(), 0)
        order.rates = get_rates(order)
        order.outcome, order.paid, order.lines, order.failure = "error", None, [], None
        order.reason = order.fault or ("no_rates" if order.rates is None else None)
        if order.reason:
            continue
        reserved = Counter()
        for pos, (commodity_id, quantity) in enumerate(order.items):
            entry = catalog.get(commodity_id)
            available = (
                None if entry is None else entry.inventory - reserved[commodity_id]
            )
            reserved[commodity_id] += quantity
            line = Record(
                pos=pos, id=commodity_id, number=quantity, seen=available, entry=entry
            )
            line.fits = entry is not None and quantity <= available
            line.value = line_value(quantity, entry, order.rates) or 0
            order.lines.append(line)
        failed_lines = [line for line in order.lines if not line.fits]
        payer_rate = lookup_rate(order.rates, order.initiator)
        if failed_lines:
            order.failure = min(failed_lines, key=lambda line: (line.id, line.pos))
            order.outcome, order.paid = "rejected", 0
            order.reason = (
                "unknown_item" if order.failure.seen is None else "insufficient_stock"
            )
        elif payer_rate == 0:
            order.reason = "bad_initiator"
        elif (
            abs(
                amount := round_half_up(
                    sum(line.value for line in order.lines) / payer_rate, 2
                )
            )
            >= 10**18
        ):
            order.reason = "bad_amount"
        else:
            order.outcome, order.paid = "accepted", amount
            for commodity_id, quantity in reserved.items():
                catalog[commodity_id].inventory -= quantity
    return settled


class ReferenceJobs:
    """Compute expected results from the input tables in a directory, with one method per job."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        rows = pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        return [
            Record(
                **{
                    k: Fraction(v) if isinstance(v, Decimal) else v
                    for k, v in row.items()
                }
            )
            for row in rows
        ]

    def distinct(self, name):
        return list(
            {tuple(vars(row).values()): row for row in self.table(name)}.values()
        )

    def fresh_catalog(self):
        catalog = {entry.id: entry for entry in self.table("commodity")}
        for entry in catalog.values():
            entry.inventory = entry.inventory or 0
        return catalog

    @cached_property
    def catalog(self):
        return self.fresh_catalog()

    @cached_property
    def changes(self):
        return sorted(
            self.distinct("commodity_changes"),
            key=lambda c: (c.changed_ts, c.change_id),
        )

    @cached_property
    def docs(self):
        docs = sorted(self.table("rate_docs"), key=lambda doc: doc.valid_from)
        for doc in docs:
            raw_rates = parse_json_object(doc.doc) or {}
            rates = {
                currency: parse_decimal(raw_rates.get(currency), 12, 6)
                for currency in QUOTED_CURRENCIES
            }
            doc.rates = None if None in rates.values() else rates
            doc.micros = (doc.valid_from - EPOCH) // timedelta(microseconds=1)
        return docs

    def doc_at(self, micros):
        index = bisect_right(self.docs, micros, key=lambda doc: doc.micros)
        return self.docs[index - 1] if index else Record(valid_from=None, rates=None)

    def doc_of(self, order):
        return self.doc_at((order.arrival_ts - EPOCH) // timedelta(microseconds=1))

    def rates_of(self, order):
        return self.doc_of(order).rates

    @cached_property
    def queue(self):
        orders = sorted(self.table("queued_orders"), key=lambda order: order.seq)
        for order in orders:
            order.items = [
                (x["id"], x["number"]) if x else (None, None) for x in order.order_items
            ]
            order.fault, order.day = (
                get_item_error(order.items),
                order.arrival_ts.date(),
            )
        return orders

    @cached_property
    def valid(self):
        return [order for order in self.queue if not order.fault]

    @cached_property
    def settled(self):
        return serve(self.queue, self.fresh_catalog(), self.rates_of)

    def with_outcome(self, *outcomes):
        return [order for order in self.settled if order.outcome in outcomes]

    @cached_property
    def sold(self):
        return [
            (order, line)
            for order in self.with_outcome("accepted")
            for line in order.lines
        ]

    @cached_property
    def messages(self):
        messages = self.distinct("raw_orders")
        max_ts_by_partition = {}
        for m in sorted(messages, key=lambda m: m.msg_offset):
            m.place = (m.msg_partition, m.msg_offset)
            m.service_ts = max(
                m.arrival_ts, max_ts_by_partition.get(m.msg_partition, m.arrival_ts)
            )
            max_ts_by_partition[m.msg_partition] = m.service_ts
            vars(m).update(decode(m.payload))
        messages.sort(key=lambda m: (m.service_ts, m.place))
        for seq, message in enumerate(messages, 1):
            message.seq = seq
        return messages

    @cached_property
    def last_past_id(self):
        return max(
            (parse_result_id(row.id) or 0 for row in self.table("past_results")),
            default=0,
        )

    @cached_property
    def answered(self):
        messages = serve(self.messages, self.fresh_catalog(), self.rates_of)
        last_id = self.last_past_id
        for message in messages:
            last_id += message.outcome != "error"
            message.id, message.reply = last_id, (
                "-1" if message.outcome == "error" else str(last_id)
            )
        return messages

    @cached_property
    def stored_totals(self):
        return {
            row.initiator: parse_decimal(row.total, 30, 2)
            for row in self.table("opening_totals")
        }

    def quote(self, order, rates):
        if rates is None:
            return "no_rates", None, None
        values = [
            line_value(n, self.catalog.get(commodity_id), rates)
            for commodity_id, n in order.items
        ]
        total = sum(filter(None, values))
        payer_rate = lookup_rate(rates, order.initiator)
        if None in values or payer_rate == 0:
            return "unknown_item" if None in values else "bad_initiator", total, None
        return "ok", total, round_half_up(total / payer_rate, 2)

    # Ingestion

    def sequence_orders(self):
        return [(*m.place, m.service_ts, m.seq) for m in self.messages]

    def decode_orders(self):
        for m in self.messages:
            counts = (None, None) if m.fault else (len(m.items), count_order_units(m))
            yield *m.place, m.fault, m.user_id, m.initiator, m.order_time, *counts

    def order_lines(self):
        for m in self.messages:
            demand = get_order_demand(m)
            for check_pos, (pos, item) in enumerate(
                sorted(enumerate(m.items), key=lambda x: x[1][0])
            ):
                yield *m.place, pos, *item, check_pos, demand[item[0]]

    def route_errors(self):
        for m in self.messages:
            payer_rate = lookup_rate(self.rates_of(m), m.initiator)
            reason = m.fault or {None: "no_rates", 0: "bad_initiator"}.get(payer_rate)
            if reason:
                yield *m.place, m.rid, m.payload, reason, reason != "bad_initiator"

    def partition_progress(self):
        raw_counts = Counter(row.msg_partition for row in self.table("raw_orders"))
        for partition, messages in group_rows(
            self.messages, lambda m: m.msg_partition
        ).items():
            offsets = [m.msg_offset for m in messages]
            lags = [m.service_ts - m.arrival_ts for m in messages]
            gaps = sum(
                next_offset - offset > 1 for offset, next_offset in pairwise(offsets)
            )
            counts = (
                len(offsets),
                raw_counts[partition] - len(offsets),
                gaps,
                sum(map(bool, lags)),
            )
            yield partition, offsets[0], offsets[-1] + 1, *counts, to_epoch_millis(
                EPOCH + max(lags)
            )

    def unmatched_requests(self):
        slots = {slot.rid: slot for slot in self.table("reply_slots")}
        requests = group_rows(self.messages, lambda m: m.rid)
        for rid, slot in slots.items():
            if slot.reply is None and rid not in requests:
                yield rid, "never_sent", 0, slot.opened_ts
        for rid, messages in requests.items():
            if rid is not None and rid not in slots:
                yield rid, "no_slot", len(messages), min(m.arrival_ts for m in messages)

    # Catalog and prices

    def load_commodity(self):
        for row in self.table("commodity"):
            issues = {
                "null_price": row.price is None,
                "price_not_positive": row.price is not None and row.price <= 0,
                "unknown_currency": row.currency not in CURRENCY_TO_RATE_CODE,
                "null_inventory": row.inventory is None,
                "negative_inventory": (row.inventory or 0) < 0,
            }
            values = (
                row.price or 0,
                row.currency,
                row.inventory or 0,
                CURRENCY_TO_RATE_CODE.get(row.currency),
            )
            yield row.id, *values, ",".join(filter(issues.get, issues))

    def merge_commodity_changes(self):
        catalog = self.fresh_catalog()
        changes = group_rows(self.changes, lambda c: c.commodity_id)
        for change in self.changes:
            apply_change(catalog, change, None)
        for commodity_id, entry in catalog.items():
            last_ts = max(
                (change.changed_ts for change in changes[commodity_id]), default=None
            )
            yield commodity_id, entry.price, entry.currency, entry.inventory, len(
                changes[commodity_id]
            ), last_ts

    @cached_property
    def versions(self):
        catalog = self.fresh_catalog()
        versions = defaultdict(
            list, {k: [(None, e.price, e.currency)] for k, e in catalog.items()}
        )
        grouped_changes = group_rows(
            self.changes, lambda c: (c.commodity_id, c.changed_ts)
        )
        for (commodity_id, changed_ts), changes in grouped_changes.items():
            for change in changes:
                apply_change(catalog, change, None)
            state = (catalog[commodity_id].price, catalog[commodity_id].currency)
            if not versions[commodity_id] or versions[commodity_id][-1][1:] != state:
                versions[commodity_id].append((changed_ts, *state))
        return dict(versions)

    def commodity_history(self):
        for commodity_id, versions in self.versions.items():
            for version_number, (version, next_version) in enumerate(
                pairwise([*versions, [None]]), 1
            ):
                yield commodity_id, version_number, version[0], next_version[
                    0
                ], *version[1:]

    def unknown_items(self):
        unknown_ids = {
            o.seq: {key for key, _ in o.items if key not in self.catalog}
            for o in self.valid
        }
        for key in set().union(*unknown_ids.values()):
            orders = [order for order in self.valid if key in unknown_ids[order.seq]]
            users = {o.user_id for o in orders}
            units = sum(get_order_demand(o)[key] for o in orders)
            sole_unknown_count = sum(
                len(unknown_ids[order.seq]) == 1 for order in orders
            )
            yield key, len(orders), len(users), units, sole_unknown_count, orders[
                0
            ].seq, orders[-1].seq

    def decode_rates(self):
        for doc in self.docs:
            for currency in QUOTED_CURRENCIES:
                yield doc.valid_from, currency, lookup_rate(
                    doc.rates, currency
                ), doc.rates is not None

    def rates_asof(self):
        for order in self.queue:
            doc = self.doc_of(order)
            yield order.seq, doc.valid_from, lookup_rate(doc.rates, order.initiator)

    def price_lines(self):
        for order in self.valid:
            rates = self.rates_of(order)
            for pos, (commodity_id, quantity) in enumerate(order.items):
                entry = self.catalog.get(commodity_id)
                pricing = (None, None, None)
                if entry:
                    pricing = (
                        entry.price or 0,
                        entry.currency,
                        lookup_rate(rates, entry.currency),
                    )
                yield order.seq, pos, commodity_id, quantity, *pricing, line_value(
                    quantity, entry, rates
                )

    def price_lines_asof(self):
        for order in self.valid:
            for pos, (commodity_id, quantity) in enumerate(order.items):
                history = [
                    v
                    for v in self.versions.get(commodity_id, [])
                    if not v[0] or v[0] <= order.arrival_ts
                ]
                if not history:
                    yield order.seq, pos, commodity_id, None, None, None, None
                    continue
                entry = Record(price=history[-1][1] or 0, currency=history[-1][2])
                value = line_value(quantity, entry, self.rates_of(order))
                yield order.seq, pos, commodity_id, len(
                    history
                ), entry.price, entry.currency, value

    def quote_orders(self):
        return [
            (order.seq, *self.quote(order, self.rates_of(order)))
            for order in self.valid
        ]

    def rate_slippage(self):
        for order in self.valid:
            *_, order_quote = self.quote(
                order, self.doc_at(order.order_time * 1000).rates
            )
            *_, arrival_quote = self.quote(order, self.rates_of(order))
            if (
                None not in (order_quote, arrival_quote)
                and order_quote != arrival_quote
            ):
                yield order.seq, order.initiator, order_quote, arrival_quote, arrival_quote - order_quote

    # Settlement

    def settle_orders(self):
        return [
            (order.seq, order.outcome, order.reason, order.paid)
            for order in self.settled
        ]

    def settle_order_backlog(self):
        return [
            (*m.place, m.seq, m.rid, m.outcome, m.reason, m.paid, m.reply)
            for m in self.answered
        ]

    def settle_order_stream(self):
        for m in self.answered:
            if m.outcome != "error":
                yield m.id, m.seq, m.rid, m.user_id, m.initiator, int(
                    m.outcome == "accepted"
                ), m.paid

    def settle_live_topic(self):
        past_results = [tuple(vars(row).values()) for row in self.table("past_results")]
        return past_results + [
            (str(row[0]), *row[3:]) for row in self.settle_order_stream()
        ]

    def resume_settlement(self):
        sold, last_result_ids = Counter(), {}
        for message in self.answered:
            for key, quantity in message.items if message.outcome == "accepted" else []:
                sold[key], last_result_ids[key] = sold[key] + quantity, message.id
        for key, entry in self.catalog.items():
            yield key, entry.price, entry.currency, entry.inventory - sold[key], sold[
                key
            ], last_result_ids.get(key)

    def commit_settlement_batches(self):
        return self.totals_after(self.answered)

    def totals_after(self, settled):
        accepted = group_rows(
            (m for m in settled if m.outcome == "accepted"), lambda m: m.initiator
        )
        for currency in {*accepted, *self.stored_totals}:
            opening = self.stored_totals.get(currency) or 0
            yield currency, opening, len(accepted[currency]), opening + sum(
                m.paid for m in accepted[currency]
            )

    def publish_replies(self):
        requests = group_rows(self.answered, lambda m: m.rid)
        for slot in self.table("reply_slots"):
            *_, latest = Record(reply=slot.reply, seq=None), *requests[slot.rid]
            yield slot.rid, latest.reply, latest.seq, len(requests[slot.rid])

    def settle_with_live_catalog(self):
        settled = serve(
            self.messages, self.fresh_catalog(), self.rates_of, self.changes
        )
        return [(m.seq, m.rid, m.outcome, m.reason, m.paid) for m in settled]

    def answer_live_slots(self):
        slots = {slot.rid: slot for slot in self.table("reply_slots")}
        for m in self.answered:
            slot = slots.get(m.rid)
            if slot and slot.opened_ts <= m.service_ts:
                yield m.seq, m.rid, m.reply, "delivered", slot.reply
                slot.reply = m.reply
            else:
                yield m.seq, m.rid, m.reply, "too_early" if slot else "no_slot", None

    def settle_with_shared_books(self):
        early, late = [], []
        for m in self.answered:
            if m.outcome != "error":
                period = (
                    early if m.service_ts < datetime(2025, 3, 17, tzinfo=UTC) else late
                )
                period.append(
                    (
                        m.seq,
                        m.user_id,
                        m.initiator,
                        int(m.outcome == "accepted"),
                        m.paid,
                    )
                )
        refunds = [
            (None, user, currency, 1, -paid)
            for _, user, currency, paid, _ in sorted(self.find_replayed_results())
        ]
        totals = Counter(
            {
                currency: total
                for currency, *_, total in self.commit_settlement_batches()
            }
        )
        for _, _, currency, _, paid in refunds:
            totals[currency] += paid
        return [
            (n, *row, totals[row[2]])
            for n, row in enumerate(early + refunds + late, self.last_past_id + 1)
        ]

    def redrive_quarantine(self):
        def find_next_rate_doc(m):
            later_docs = (
                doc for doc in self.docs if doc.rates and doc.valid_from > m.arrival_ts
            )
            return next(later_docs, Record(valid_from=None, rates=None))

        catalog = self.fresh_catalog()
        last_id = max((m.id for m in self.answered), default=0)
        quarantined = [
            m
            for m in serve(self.messages, catalog, self.rates_of)
            if m.reason == "no_rates"
        ]
        for m in serve(quarantined, catalog, lambda m: find_next_rate_doc(m).rates):
            last_id += m.outcome != "error"
            reply = "-1" if m.outcome == "error" else str(last_id)
            yield m.seq, m.rid, find_next_rate_doc(
                m
            ).valid_from, m.outcome, m.reason, m.paid, reply

    def stockout_periods(self):
        stock_deltas = defaultdict(Counter)
        rejection_times = defaultdict(list)
        for change in self.changes:
            stock_deltas[change.commodity_id][change.changed_ts] += change.added or 0
        for m in serve(
            self.messages, self.fresh_catalog(), self.rates_of, self.changes
        ):
            for key, units in get_order_demand(m).items():
                if m.outcome == "accepted":
                    stock_deltas[key][m.service_ts] -= units
                elif m.outcome == "rejected" and units:
                    rejection_times[key].append(m.service_ts)
        for key in {*stock_deltas, *self.catalog}:
            opening = (
                [(None, self.catalog[key].inventory)] if key in self.catalog else []
            )
            stock_level = 0
            was_out_of_stock = False
            periods = []
            for ts, delta in opening + sorted(stock_deltas[key].items()):
                stock_level += delta
                if stock_level <= 0 and not was_out_of_stock:
                    periods.append([ts, None])
                elif stock_level > 0 and was_out_of_stock:
                    periods[-1][1] = ts
                was_out_of_stock = stock_level <= 0
            for period_number, (start, end) in enumerate(periods, 1):
                rejected_count = sum(
                    (not start or start <= ts) and (not end or ts < end)
                    for ts in rejection_times[key]
                )
                yield key, period_number, start, end, rejected_count

    def settle_daily_runs(self):
        remaining_stock = sum(entry.inventory for entry in self.catalog.values())
        for day, messages in group_rows(
            self.answered, lambda m: m.service_ts.date()
        ).items():
            units = sum(
                count_order_units(m) for m in messages if m.outcome == "accepted"
            )
            remaining_stock -= units
            yield day, *count_outcomes(messages), units, remaining_stock, messages[
                -1
            ].id

    def audit_trail(self):
        for m in self.answered:
            failure = (
                (m.failure.id, m.failure.number, m.failure.seen)
                if m.failure
                else [None] * 3
            )
            has_zero_rate_line = m.outcome == "accepted" and any(
                lookup_rate(m.rates, line.entry.currency) == 0 for line in m.lines
            )
            sorted_items = sorted(m.items, key=lambda item: item[0])
            items = ", ".join(
                f"{{ id: {key}, number: {quantity} }}" for key, quantity in sorted_items
            )
            header = (
                f"user_id: {m.user_id}, initiator: {m.initiator}, time: {m.order_time}"
            )
            text = None if m.fault else f"{{ {header}, items: [{items}] }}"
            yield m.seq, m.rid, m.outcome, m.reason, *failure, has_zero_rate_line, text

    def restocked_catalog(self):
        catalog = self.fresh_catalog()
        for change in self.changes:
            if change.commodity_id in catalog:
                catalog[change.commodity_id].inventory += change.added or 0
        return catalog

    def restate_after_restock(self):
        restated = serve(self.queue, self.restocked_catalog(), self.rates_of)
        for old, new in zip(self.settled, restated):
            if old.outcome != new.outcome:
                paid_delta = (new.paid or 0) - (old.paid or 0)
                yield old.seq, old.user_id, old.initiator, old.outcome, new.outcome, paid_delta

    # Inventory

    def check_availability(self):
        for order in self.valid:
            demand = get_order_demand(order)
            excess_demand = [
                n - self.catalog[k].inventory
                for k, n in demand.items()
                if k in self.catalog
            ]
            shortfalls = [n for n in excess_demand if n > 0]
            unknown = len(demand) - len(excess_demand)
            yield order.seq, len(demand), unknown, len(shortfalls), sum(
                shortfalls
            ), not (shortfalls or unknown)

    def allocate_stock(self):
        orders = [Record(**vars(order) | {"initiator": "RMB"}) for order in self.valid]
        settled = serve(orders, self.fresh_catalog(), lambda _: {"RMB": Fraction(1)})
        return [(order.seq, order.outcome == "accepted") for order in settled]

    def stock_ledger(self):
        for order in self.settled:
            for line in order.lines:
                allocated = line.number if order.outcome == "accepted" else 0
                yield order.seq, line.pos, line.id, line.number, line.seen, line.fits, allocated

    def first_failure(self):
        for o in self.with_outcome("rejected"):
            yield o.seq, o.failure.pos, o.failure.id, o.reason, o.failure.number, o.failure.seen

    def closing_inventory(self):
        sales = group_rows(
            (sale for sale in self.sold if sale[1].number), lambda sale: sale[1].id
        )
        for commodity_id, entry in self.catalog.items():
            units = sum(line.number for _, line in sales[commodity_id])
            sold_out_at = (None, None)
            if 0 < entry.inventory == units:
                sold_out_at = (
                    sales[commodity_id][-1][0].seq,
                    sales[commodity_id][-1][0].arrival_ts,
                )
            order_seqs = {order.seq for order, _ in sales[commodity_id]}
            yield commodity_id, entry.inventory, units, entry.inventory - units, len(
                order_seqs
            ), *sold_out_at

    def daily_inventory(self):
        sold = Counter()
        days = sorted({order.day for order in self.queue})
        for order, line in self.sold:
            sold[line.id, order.day] += line.number
        for key, entry in self.catalog.items():
            closing = entry.inventory
            for day in days:
                closing -= sold[key, day]
                sold_7d = sum(sold[key, day - offset * DAY] for offset in range(7))
                yield key, day, sold[key, day], closing, sold_7d, (
                    7 * closing / sold_7d if sold_7d else None
                )

    def restock_needed(self):
        demand, first_shortfall_orders = Counter(), {}
        for order in self.valid:
            if self.quote(order, self.rates_of(order))[0] == "ok":
                for commodity_id, quantity in order.items:
                    demand[commodity_id] += quantity
                    if demand[commodity_id] > self.catalog[commodity_id].inventory:
                        first_shortfall_orders.setdefault(commodity_id, order)
        for commodity_id, order in first_shortfall_orders.items():
            shortfall = demand[commodity_id] - self.catalog[commodity_id].inventory
            yield commodity_id, demand[
                commodity_id
            ], shortfall, order.seq, order.arrival_ts

    def release_backorders(self):
        catalog = self.restocked_catalog()
        for _, line in self.sold:
            catalog[line.id].inventory -= line.number
        backorders = [
            order for order in self.settled if order.reason == "insufficient_stock"
        ]
        for o in serve(
            [o for o in backorders if lookup_rate(o.rates, o.initiator)],
            catalog,
            self.rates_of,
        ):
            yield o.seq, not o.failure, o.failure and o.failure.id, sum(
                x.value for x in o.lines
            )

    def displaced_orders(self):
        sales = group_rows(self.sold, lambda sale: sale[1].id)
        for order in self.settled:
            if order.reason == "insufficient_stock":
                commodity_id, displaced_by = order.failure.id, (None, None, None)
                demand = get_order_demand(order)[commodity_id]
                if demand <= self.catalog[commodity_id].inventory:
                    first = next(
                        o
                        for o, line in sales[commodity_id]
                        if line.seen - line.number < demand
                    )
                    displaced_by = (
                        first.seq,
                        first.user_id,
                        to_epoch_millis(order.arrival_ts)
                        - to_epoch_millis(first.arrival_ts),
                    )
                yield order.seq, commodity_id, demand, *displaced_by

    def contention_groups(self):
        fulfillable = [
            o for o, row in zip(self.valid, self.check_availability()) if row[-1]
        ]
        demand = Counter()
        for order in fulfillable:
            demand.update(get_order_demand(order))
        groups = {
            key: {key} for key, n in demand.items() if n > self.catalog[key].inventory
        }
        contended_ids = [
            [key for key, n in order.items if n and key in groups]
            for order in fulfillable
        ]
        for src, dst in (pair for keys in contended_ids for pair in pairwise(keys)):
            smaller, larger = sorted((groups[src], groups[dst]), key=len)
            if smaller is not larger:
                larger |= smaller
                groups.update(dict.fromkeys(smaller, larger))
        group_ids = {key: min(group) for key, group in groups.items()}
        order_counts = Counter(group_ids[keys[0]] for keys in contended_ids if keys)
        return [
            (key, group_ids[key], len(group), order_counts[group_ids[key]])
            for key, group in groups.items()
        ]

    # Ledger

    def append_results(self):
        yield from ((*vars(row).values(), None) for row in self.table("past_results"))
        for result_id, o in enumerate(
            self.with_outcome("accepted", "rejected"), self.last_past_id + 1
        ):
            yield str(result_id), o.user_id, o.initiator, int(
                o.outcome == "accepted"
            ), o.paid, o.seq

    def running_totals(self):
        totals = dict(self.stored_totals)
        for order in self.with_outcome("accepted"):
            totals[order.initiator] = (totals.get(order.initiator) or 0) + order.paid
            yield order.seq, order.initiator, order.paid, totals[order.initiator]

    def currency_totals(self):
        return self.totals_after(self.settled)

    def verify_books(self):
        reply_count = len(self.answered)
        result_count = sum(message.outcome != "error" for message in self.answered)
        yield "one_reply_per_message", reply_count, 0
        yield "reply_names_result_or_error", reply_count, 0
        yield "result_ids_consecutive", result_count, 0
        yield "totals_equal_payments", len(list(self.totals_after(self.answered))), 0
        yield "stock_equals_opening_less_sales", len(self.catalog), 0

    def single_precision_drift(self):
        for order in self.with_outcome("accepted"):
            total = float32(0)
            for line in sorted(order.lines, key=lambda line: (line.id, line.pos)):
                price = line.entry.price or 0
                rate = lookup_rate(order.rates, line.entry.currency)
                total += float32(line.number) * float32(price) * float32(rate)
            float_paid = float(
                total / float32(lookup_rate(order.rates, order.initiator))
            )
            if drift := round_half_up(Fraction(repr(float_paid)), 2) - order.paid:
                yield order.seq, order.initiator, order.paid, float_paid, drift

    def audit_result_ids(self):
        rows_by_id = group_rows(
            self.table("past_results"), lambda row: parse_result_id(row.id)
        )
        yield "not_numeric", 0, 0, len(rows_by_id.pop(None, []))
        yield "range", min(rows_by_id, default=0), max(rows_by_id, default=0), sum(
            map(len, rows_by_id.values())
        )
        for prev_id, next_id in pairwise(sorted(rows_by_id)):
            if next_id - prev_id > 1:
                yield "gap", prev_id + 1, next_id - 1, 0
        for result_id, rows in rows_by_id.items():
            if len(rows) > 1:
                values_match = (
                    len({(r.user_id, r.initiator, r.success, r.paid) for r in rows})
                    == 1
                )
                yield "repeat" if values_match else "clash", result_id, result_id, len(
                    rows
                )

    @cached_property
    def past_payments(self):
        return [row for row in self.distinct("past_results") if row.success == 1]

    def reconcile_totals(self):
        payments = group_rows(self.past_payments, lambda row: row.initiator)
        for currency in {*payments, *self.stored_totals}:
            booked = sum(row.paid for row in payments[currency])
            stored = self.stored_totals.get(currency)
            if stored is None:
                comparison = None, (
                    "unreadable" if currency in self.stored_totals else "no_total"
                )
            else:
                comparison = stored - booked, "equal" if stored == booked else "differs"
            yield currency, len(payments[currency]), booked, stored, *comparison

    def find_replayed_results(self):
        charges = (
            r
            for r in self.past_payments
            if r.paid > 0 and parse_result_id(r.id) is not None
        )
        for charge_key, rows in group_rows(
            charges, lambda r: (r.user_id, r.initiator, r.paid)
        ).items():
            for prev_id, result_id in pairwise(sorted({int(row.id) for row in rows})):
                if result_id - prev_id <= 50:
                    yield result_id, *charge_key, prev_id

    def sample_results_for_audit(self):
        charges = sorted(
            (r.initiator, r.id, r.user_id, r.paid)
            for r in self.past_payments
            if r.paid > 0
        )
        for rows in group_rows(charges, lambda row: row[0]).values():
            cumulative = list(accumulate(row[3] for row in rows))
            hits = Counter(
                bisect_left(cumulative, cumulative[-1] * (2 * k - 1) / 400)
                for k in range(1, 201)
            )
            yield from (
                (*rows[index], cumulative[index], count)
                for index, count in hits.items()
            )

    # Users

    def user_statements(self):
        entries = [("past", r.success == 1, r) for r in self.distinct("past_results")]
        entries += [
            ("new", o.outcome == "accepted", o)
            for o in self.with_outcome("accepted", "rejected")
        ]
        for key, rows in group_rows(
            entries, lambda e: (e[2].user_id, e[2].initiator)
        ).items():
            past, new = (
                [r.paid for label, ok, r in rows if ok and label == period]
                for period in ("past", "new")
            )
            rejected_count = len(rows) - len(past + new)
            yield *key, len(past), sum(past), len(new), sum(new), rejected_count, sum(
                past + new
            )

    def double_charged_requests(self):
        charges = (order for order in self.with_outcome("accepted") if order.rid)
        for key, (first, *duplicates) in group_rows(
            charges, lambda o: (o.rid, o.user_id)
        ).items():
            for o in duplicates:
                is_same_order = (o.initiator, sorted(o.items)) == (
                    first.initiator,
                    sorted(first.items),
                )
                yield o.seq, *key, first.seq, o.initiator, o.paid, count_order_units(
                    o
                ), is_same_order

    def reorders_after_rejection(self):
        for user, orders in group_rows(
            self.with_outcome("accepted", "rejected"), lambda o: o.user_id
        ).items():
            next_accepted, rejections_between = None, 0
            for order in reversed(orders):
                if order.outcome == "accepted":
                    next_accepted, rejections_between = order, 0
                    continue
                if next_accepted is None:
                    yield order.seq, user, None, rejections_between, None, None
                else:
                    wait_ms = to_epoch_millis(
                        next_accepted.arrival_ts
                    ) - to_epoch_millis(order.arrival_ts)
                    common_ids = (
                        get_order_demand(order).keys()
                        & get_order_demand(next_accepted).keys()
                    )
                    yield order.seq, user, next_accepted.seq, rejections_between, wait_ms, len(
                        common_ids
                    )
                rejections_between += 1

    # Financial reports

    def settlement_rollup(self):
        groups = defaultdict(list, {("all", "all"): []})
        for order in self.settled:
            for day in (str(order.day), "all"):
                for currency in (
                    (
                        order.initiator
                        if order.initiator in CURRENCY_TO_RATE_CODE
                        else "other"
                    ),
                    "all",
                ):
                    groups[day, currency].append(order)
        for (day, currency), orders in groups.items():
            accepted, rejected, errors = count_outcomes(orders)
            buyers = {order.user_id for order in orders if order.outcome == "accepted"}
            paid = (
                None if currency == "all" else sum(order.paid or 0 for order in orders)
            )
            acceptance_rate = (
                accepted / (accepted + rejected) if accepted + rejected else None
            )
            yield day, currency, accepted, rejected, errors, len(
                buyers
            ), paid, acceptance_rate

    def lost_revenue(self):
        for key, orders in group_rows(
            self.with_outcome("rejected"), lambda o: o.failure.id
        ).items():
            lines = [line for order in orders for line in order.lines]
            total_lost = sum(x.value for x in lines)
            commodity_lost = sum(x.value for x in lines if x.id == key)
            yield key, key in self.catalog, len(orders), len(
                {o.user_id for o in orders}
            ), total_lost, commodity_lost

    def currency_flows(self):
        flows = defaultdict(list)
        for order, line in self.sold:
            if line.entry.currency in CURRENCY_TO_RATE_CODE:
                flows[
                    order.day,
                    CURRENCY_TO_RATE_CODE[order.initiator],
                    CURRENCY_TO_RATE_CODE[line.entry.currency],
                ].append(line)
        for (day, payer_currency, price_currency), lines in flows.items():
            amount = sum(line.number * (line.entry.price or 0) for line in lines)
            value = sum(line.value for line in lines)
            reverse_value = sum(
                line.value
                for line in flows.get((day, price_currency, payer_currency), [])
            )
            yield day, payer_currency, price_currency, len(
                lines
            ), amount, value, value - reverse_value

    def revalue_receipts(self):
        accepted = sorted(
            self.with_outcome("accepted"), key=lambda o: o.arrival_ts, reverse=True
        )
        for currency in CURRENCY_TO_RATE_CODE:
            pending = [order for order in accepted if order.initiator == currency]
            balance = 0
            booked = 0
            for doc in self.docs:
                while pending and pending[-1].arrival_ts < doc.valid_from:
                    order = pending.pop()
                    balance = balance + order.paid
                    booked = booked + order.paid * lookup_rate(order.rates, currency)
                if (rate := lookup_rate(doc.rates, currency)) is not None:
                    yield doc.valid_from, currency, rate, balance, booked, balance * rate - booked

    def top_commodities(self):
        sales = group_rows(self.sold, lambda sale: (sale[0].day, sale[1].id))
        revenue = {
            key: sum(line.value for _, line in rows) for key, rows in sales.items()
        }
        ranked_keys = sorted(
            (k for k in revenue if revenue[k] > 0), key=lambda k: (-revenue[k], k)
        )
        daily_rankings = group_rows(ranked_keys, lambda key: key[0]).values()
        ranks = {
            key: rank for keys in daily_rankings for rank, key in enumerate(keys, 1)
        }
        for (day, key), rank in ranks.items():
            if rank <= 10:
                units = sum(line.number for _, line in sales[day, key])
                yield day, rank, key, units, revenue[day, key], ranks.get(
                    (day - DAY, key)
                )

    def revenue_classes(self):
        revenue = dict.fromkeys(self.catalog, 0)
        cumulative = 0
        for _, line in self.sold:
            revenue[line.id] += line.value
        total = sum(revenue.values())
        for rank, key in enumerate(
            sorted(revenue, key=lambda key: (-revenue[key], key)), 1
        ):
            abc_class = (
                "A"
                if 100 * cumulative < 80 * total
                else "B" if 100 * cumulative < 95 * total else "C"
            )
            cumulative += revenue[key]
            yield key, revenue[key], rank, cumulative, abc_class

    # Market basket analysis

    @cached_property
    def baskets(self):
        return [
            sorted(key for key in get_order_demand(order) if key in self.catalog)
            for order in self.valid
        ]

    def ordered_together(self):
        order_counts = Counter(key for basket in self.baskets for key in basket)
        pair_counts = Counter(
            pair for basket in self.baskets for pair in permutations(basket, 2)
        )
        ranked_pairs = sorted(
            (p for p in pair_counts if pair_counts[p] >= 2),
            key=lambda p: (-pair_counts[p], p),
        )
        for pairs in group_rows(ranked_pairs, lambda pair: pair[0]).values():
            for rank, (key, other_key) in enumerate(pairs[:5], 1):
                confidence = pair_counts[key, other_key] / order_counts[key]
                lift = confidence * len(self.baskets) / order_counts[other_key]
                yield key, rank, other_key, pair_counts[
                    key, other_key
                ], confidence, lift

    def frequent_baskets(self):
        def extend_itemset(prefix, suffixes):
            suffixes_by_item = defaultdict(list)
            for suffix in suffixes:
                for index, key in enumerate(suffix, 1):
                    suffixes_by_item[key].append(suffix[index:])
            for key, item_suffixes in suffixes_by_item.items():
                if len(item_suffixes) >= 10:
                    yield [*prefix, key], len(item_suffixes)
                    yield from extend_itemset(
                        [*prefix, key], item_suffixes if len(prefix) < 3 else []
                    )

        for itemset, support in extend_itemset([], self.baskets):
            if len(itemset) > 1:
                min_inventory = min(self.catalog[key].inventory for key in itemset)
                yield ",".join(map(str, itemset)), len(itemset), support, min_inventory

    # Stream monitoring

    def archive_order_stream(self):
        for key, rows in group_rows(
            self.messages, lambda m: (m.arrival_ts.date(), m.fault or "ok")
        ).items():
            payload_bytes = sum(len((m.payload or "").encode()) for m in rows)
            yield *key, len(rows), payload_bytes, sum(m.rid is None for m in rows)

    def stream_traffic(self):
        for minute, rows in group_rows(
            self.messages, lambda m: floor_timestamp(m.arrival_ts, minutes=1)
        ).items():
            partitions = {m.msg_partition for m in rows}
            invalid_count = sum(bool(m.fault) for m in rows)
            peak = max(Counter(m.arrival_ts.second // 3 for m in rows).values())
            yield minute, len(rows), len(partitions), invalid_count, sum(
                len(m.items) for m in rows
            ), peak

    def stream_first_requests(self):
        for rid, rows in group_rows(
            (m for m in self.messages if m.rid), lambda m: m.rid
        ).items():
            rows.sort(key=lambda m: (m.arrival_ts, m.place))
            payload_changed = len({m.payload for m in rows}) > 1
            yield rid, *rows[0].place, rows[0].arrival_ts, rows[-1].arrival_ts, len(
                rows
            ) - 1, payload_changed

    def stream_quote_orders(self):
        hourly_quotes = defaultdict(list)
        for m in self.messages:
            status, _, amount = self.quote(m, self.rates_of(m))
            if not m.fault and status == "ok":
                hourly_quotes[
                    floor_timestamp(m.arrival_ts, hours=1), m.initiator
                ].append(amount)
        return [
            (*key, len(quotes), sum(quotes), max(quotes))
            for key, quotes in hourly_quotes.items()
        ]

    def stream_request_timeouts(self):
        requests = group_rows(self.messages, lambda m: m.rid)
        timeout = timedelta(seconds=50)
        for slot in self.table("reply_slots"):
            if slot.reply is None:
                arrivals = (message.arrival_ts for message in requests[slot.rid])
                on_time_arrivals = [
                    ts for ts in arrivals if abs(ts - slot.opened_ts) <= timeout
                ]
                first_arrival_ts = min(on_time_arrivals, default=None)
                delay_ms = first_arrival_ts and to_epoch_millis(
                    first_arrival_ts
                ) - to_epoch_millis(slot.opened_ts)
                yield slot.rid, len(
                    on_time_arrivals
                ), first_arrival_ts, delay_ms, not on_time_arrivals

    def stream_commodity_demand(self):
        windows = defaultdict(list)
        for order in self.valid:
            for key, quantity in get_order_demand(order).items():
                for offset in range(4):
                    windows[
                        floor_timestamp(order.arrival_ts, hours=6) - offset * DAY / 4,
                        key,
                    ].append(quantity)
        return [
            (*key, len(quantities), sum(quantities), max(quantities))
            for key, quantities in windows.items()
        ]

    def stream_oversold_alerts(self):
        demand, alerts = Counter(), {}
        for order in self.valid:
            for commodity_id, quantity in get_order_demand(order).items():
                if quantity and commodity_id in self.catalog:
                    demand[commodity_id] += quantity
                    details = order.seq, order.arrival_ts, demand[commodity_id]
                    if (
                        5 * demand[commodity_id]
                        >= 4 * self.catalog[commodity_id].inventory
                    ):
                        alerts.setdefault((commodity_id, "low"), details)
                    if demand[commodity_id] > self.catalog[commodity_id].inventory:
                        alerts.setdefault((commodity_id, "oversold"), details)
        return [(*alert_key, *details) for alert_key, details in alerts.items()]

    def stream_user_sessions(self):
        sessions = []
        for order in sorted(self.queue, key=lambda o: (o.user_id, o.arrival_ts)):
            prev = sessions[-1][-1] if sessions else None
            if (
                not prev
                or prev.user_id != order.user_id
                or order.arrival_ts - prev.arrival_ts > DAY / 48
            ):
                sessions.append([])
            sessions[-1].append(order)
        for orders in sessions:
            stats = (
                len(orders),
                sum(len(o.items) for o in orders),
                min(o.seq for o in orders),
            )
            yield orders[0].user_id, orders[0].arrival_ts, orders[-1].arrival_ts, *stats
