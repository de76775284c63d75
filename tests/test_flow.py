"""Orders, shipments, scrap and activity on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from millwright.plans import flow
from millwright.plans.flow.activity import distinct_in_span, summarise_days, united

LOGS = (
    "production_log_id long, production_order_id long, machine_id long, operator_id long, log_date date, "
    "units_produced decimal(14,3), units_scrapped decimal(14,3)"
)
SHIPMENTS = "shipment_id long, production_order_id long, shipped_quantity decimal(14,3), shipment_date date, status string"


def day(number: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=number)


@pytest.fixture
def many_slices(spark):
    """Keep small tables in several slices, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_open_orders_by_stretch_of_days(spark):
    orders = [
        (1, 7, day(0), day(4), "Completed"),
        (1, 7, day(0), day(4), "Completed"),
        (2, 7, day(2), day(2), None),  # a single day
        (3, 7, day(5), day(6), "OnHold"),  # starts as the first one ends
        (4, 7, day(9), day(9), "Scheduled"),  # after two days without orders
        (5, 7, day(3), day(1), "Scheduled"),
        (6, 7, day(0), day(9), "Cancelled"),
        (7, 8, day(0), day(0), "cancelled"),
    ]
    schema = "production_order_id long, item_id long, scheduled_start_date date, scheduled_end_date date, status string"
    found = sorted(tuple(r) for r in flow.open_orders_peak(spark.createDataFrame(orders, schema)).collect())
    assert found == [
        (7, day(0), day(1), 1, False),
        (7, day(2), day(2), 2, True),
        (7, day(3), day(6), 1, False),
        (7, day(9), day(9), 1, False),
        (8, day(0), day(0), 1, True),
    ]


def log(i, order, date, made, scrap=0, machine=1, operator=1):
    return (i, order, machine, operator, day(date), None if made is None else Decimal(made), Decimal(scrap))


def test_shipments_take_units_first_in_first_out(spark, many_slices):
    logs = [log(1, 1, 2, 10), log(2, 1, 1, 5), log(3, 1, 1, 5), log(3, 1, 1, 5), log(4, 1, 0, None), log(5, 1, 0, -3)]
    logs += [log(6, 3, 0, 9)]
    shipments = [
        (11, 1, Decimal(7), day(0), "Delivered"),
        (12, 1, Decimal(3), day(1), None),
        (12, 1, Decimal(3), day(1), None),
        (10, 1, Decimal(15), day(1), "Delayed"),  # before 12: smaller id on the same day
        (13, 1, Decimal(50), day(0), "Cancelled"),
        (14, 1, None, day(0), "Delivered"),
        (15, 2, Decimal("0.5"), day(0), "Delivered"),
    ]
    found = flow.shipment_batches(spark.createDataFrame(shipments, SHIPMENTS), spark.createDataFrame(logs, LOGS))
    assert {(r.shipment_id, r.production_log_id): r.quantity for r in found.collect()} == {
        (11, 2): 5,
        (11, 3): 2,
        (10, 3): 3,
        (10, 1): 10,
        (10, None): 2,
        (12, None): 3,
        (15, None): Decimal("0.5"),
    }


def test_one_order_with_very_many_rows(spark, many_slices):
    rng = random.Random(1)
    logs = [log(i, 1, i // 50, rng.randint(0, 9)) for i in range(3_000)]
    shipments = [(i, 1, Decimal(rng.randint(0, 30)), day(i // 9), "Delivered") for i in range(1_000)]
    found = flow.shipment_batches(spark.createDataFrame(shipments, SHIPMENTS), spark.createDataFrame(logs, LOGS)).collect()
    units = [i for i, _, _, _, _, made, _ in logs for _ in range(int(made))]
    taken = [i for i, _, quantity, *_ in shipments for _ in range(int(quantity))]
    expected = Counter(zip(taken, units + [None] * len(taken), strict=False))
    assert {(r.shipment_id, r.production_log_id): r.quantity for r in found} == expected
    assert len(found) == len(expected)


def test_hot_spots_need_more_than_chance(spark):
    logs = [log(i, 1, 0, 95, 5 if i < 60 else 4, machine=1) for i in range(100)]
    logs += [log(100 + i, 2, 0, 95, 0, machine=2, operator=2) for i in range(300)]
    logs += [log(400, 2, 0, 0, 9, machine=3, operator=2), log(401, 2, 0, None, 0, machine=3, operator=2)]
    logs += [log(500, 99, 0, 0, 9), log(501, 1, 0, 0, 9, operator=99), logs[0]]
    orders = spark.createDataFrame([(1, 5), (1, 5), (2, 6)], "production_order_id long, item_id long")
    operators = spark.createDataFrame([(1, None), (2, "Day")], "operator_id long, shift string")
    found = flow.scrap_hot_spots(spark.createDataFrame(logs, LOGS), orders, operators).collect()
    # Machine 1, the missing shift and item 5 are the same 100 logs; the one bad log of machine 3 may be chance.
    assert {(r.mix, r.machine_id, r.shift, r.item_id) for r in found} == {
        ("machine_id", 1, None, None),
        ("shift", None, None, None),
        ("item_id", None, None, 5),
        ("machine_id+shift", 1, None, None),
        ("machine_id+item_id", 1, None, 5),
        ("shift+item_id", None, None, 5),
        ("machine_id+shift+item_id", 1, None, 5),
    }
    n, p = 100, 0.6
    lower = (p + 4.5 / n - 3 * (p * (1 - p) / n + 2.25 / n**2) ** 0.5) / (1 + 9 / n)
    assert all((r.logs, r.bad_logs) == (100, 60) and r.lower_bound == pytest.approx(lower) for r in found)


def test_spans_from_stored_summaries(spark, tmp_path):
    rng = random.Random(2)
    rows = [(d, rng.randrange(40_000)) for d in (0, 1, 2, 9, 31, 32) for _ in range(20_000 if d < 9 else 6)]
    logs = [log(i, order, d, 1, machine=order % 7, operator=d) for i, (d, order) in enumerate(rows)]
    table = spark.createDataFrame(logs, LOGS)
    found = flow.daily_activity_sketches(table, f"{tmp_path}/days").collect()

    def check(found, span):
        assert len(found) == 6
        for r in found:
            near = [(d, order) for d, order in rows if day(d) <= r.log_date < day(d + span)]
            exact = len({o % 7 for _, o in near}), len({d for d, _ in near}), len({o for _, o in near})
            for estimate, true in zip(tuple(r)[1:], exact, strict=True):
                assert round(estimate) == true if true < 10 else abs(estimate - true) <= 0.05 * true

    check(found, 30)
    check(distinct_in_span(spark.read.parquet(f"{tmp_path}/days"), 2).collect(), 2)
    halves = [summarise_days(table.where(f"production_log_id % 2 = {i}")) for i in (0, 1)]
    check(distinct_in_span(united(*halves), 8).collect(), 8)
