"""Enrichments against values the curated plant tables hold for known rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from millwright.operators import features as fe


def test_inventory_status_and_value(spark):
    rows = [
        (1, Decimal("288.060"), Decimal("178.830"), Decimal("2938.87")),
        (2, Decimal("169.970"), Decimal("445.860"), Decimal("194980.56")),
        (3, Decimal("144.440"), Decimal("129.410"), Decimal("6955.48")),
        (4, Decimal("0.000"), Decimal("0.000"), Decimal("1.00")),
        (5, Decimal("0.000"), Decimal("10.000"), None),
        (6, Decimal("41.000"), Decimal("10.000"), Decimal("1.00")),
    ]
    df = spark.createDataFrame(
        rows, "item_id long, quantity_on_hand decimal(14,3), reorder_level decimal(14,3), unit_cost decimal(14,2)"
    )
    got = {r.item_id: (r.inventory_status, r.inventory_value) for r in fe.enrich_inventory(df).collect()}
    assert got[1] == ("Adequate", 846570.89)
    assert got[2] == ("Shortage", 33140845.78)
    assert got[3] == ("Low", 1004649.53)
    assert got[4][0] == "Adequate"
    assert got[5] == ("OutOfStock", None)
    assert got[6][0] == "Overstock"


def test_purchase_order_delay(spark):
    rows = [
        (1, dt.date(2025, 5, 10), dt.date(2025, 5, 27), "PartiallyReceived"),
        (2, dt.date(2024, 2, 17), dt.date(2024, 3, 12), "Received"),
        (3, dt.date(2025, 11, 16), dt.date(2025, 12, 7), "Cancelled"),
        (4, dt.date(2025, 11, 16), None, "Pending"),
        (5, dt.date(2025, 11, 16), dt.date(2026, 2, 1), "Approved"),
        (6, dt.date(2025, 11, 16), dt.date(2025, 12, 1), "received"),
    ]
    df = spark.createDataFrame(rows, "purchase_order_id long, order_date date, expected_delivery_date date, status string")
    got = {
        r.purchase_order_id: (r.days_to_expected_delivery, r.supplier_delay_days, r.supplier_delay)
        for r in fe.enrich_purchase_orders(df).collect()
    }
    assert got[1] == (17, 219, 1)
    assert got[2] == (24, 0, 0)
    assert got[3] == (21, None, 0)
    assert got[4] == (None, None, 0)
    assert got[5] == (77, 0, 0)
    assert got[6] == (15, 0, 0)


def test_machine_overdue(spark):
    machines = spark.createDataFrame([(1,), (2,), (3,)], "machine_id long")
    logs = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 9, 23, 7, 33, 55), "Completed"),
            (2, dt.datetime(2024, 10, 22, 1, 20, 36), "Completed"),
            (3, dt.datetime(2025, 12, 1), "Scheduled"),
        ],
        "machine_id long, start_time timestamp_ntz, status string",
    )
    got = {r.machine_id: (r.days_since_last_maintenance, r.maintenance_overdue) for r in fe.enrich_machines(machines, logs).collect()}
    assert got == {1: (99, 0), 2: (435, 1), 3: (None, 1)}


def test_production_delay_counts_from_midnight_of_scheduled_end(spark):
    orders = spark.createDataFrame(
        [(1, dt.date(2025, 3, 10), Decimal("100.000"), Decimal("95.000")), (2, dt.date(2025, 3, 10), Decimal("0.000"), None)],
        "production_order_id long, scheduled_end_date date, planned_quantity decimal(14,3), actual_quantity decimal(14,3)",
    )
    logs = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 10, 6, 0))], "production_order_id long, shift_end_time timestamp_ntz"
    )
    got = {r.production_order_id: r for r in fe.enrich_production_orders(orders, logs).collect()}
    assert got[1].production_delay_minutes == 360.0 and got[1].is_delayed == 1
    assert got[1].completion_rate == 0.95 and got[1].quantity_variance == -5.0
    assert got[2].production_delay_minutes == 0.0 and got[2].completion_rate == 0.0


def test_shipment_delay_and_on_time(spark):
    rows = [
        (1, dt.date(2025, 1, 5), dt.date(2025, 1, 3)),
        (2, dt.date(2025, 1, 5), dt.date(2025, 1, 8)),
        (3, None, dt.date(2025, 1, 8)),
        (4, dt.date(2025, 1, 5), None),
    ]
    df = spark.createDataFrame(rows, "shipment_id long, estimated_arrival_date date, actual_arrival_date date")
    got = {r.shipment_id: (r.shipment_delay_days, r.on_time_delivery) for r in fe.enrich_shipments(df).collect()}
    assert got == {1: (0, 1), 2: (3, 0), 3: (None, 1), 4: (None, None)}


def test_inspection_and_maintenance_flags(spark):
    qi = spark.createDataFrame([(1, "Fail"), (2, "Pass"), (3, None), (4, "fail")], "inspection_id long, result string")
    assert [r.inspection_passed for r in fe.enrich_inspections(qi).orderBy("inspection_id").collect()] == [0, 1, 1, 1]
    ml = spark.createDataFrame(
        [(1, "Emergency", dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 9, 30)), (2, "Preventive", dt.datetime(2025, 1, 1), None)],
        "maintenance_log_id long, maintenance_type string, start_time timestamp_ntz, end_time timestamp_ntz",
    )
    got = [(r.maintenance_duration_hours, r.is_unplanned) for r in fe.enrich_maintenance(ml).orderBy("maintenance_log_id").collect()]
    assert got == [(1.5, 1), (0.0, 0)]
