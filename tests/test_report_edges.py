"""Report behaviour on small hand-built tables: ties, gaps, empty inputs, outer joins."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from millwright.functions.numeric import mean_half_up
from millwright.plans import customers, executive, inventory, machines, procurement, production

D = dt.date
TS = dt.datetime
LOGS = (
    "production_log_id long, production_order_id long, machine_id long, operator_id long, log_date date, "
    "shift_start_time timestamp_ntz, shift_end_time timestamp_ntz, units_produced decimal(14,3), "
    "units_scrapped decimal(14,3), downtime_minutes int"
)
MACHINES = "machine_id long, machine_code string, machine_name string, machine_type string, status string"
READINGS = "machine_id long, reading_ts timestamp_ntz, temperature decimal(8,3), vibration decimal(8,3), is_anomaly int"
MAINT = (
    "maintenance_log_id long, machine_id long, maintenance_type string, start_time timestamp_ntz, "
    "end_time timestamp_ntz, cost decimal(12,2), status string"
)


def log(i, order, machine, down, units="10.000", scrap="0.000", day=D(2024, 1, 1)):
    start = TS(day.year, day.month, day.day, 6)
    return (i, order, machine, 1, day, start, start + dt.timedelta(hours=8), Decimal(units), Decimal(scrap), down)


def test_downtime_mean_truncates(spark):
    logs = spark.createDataFrame([log(1, 1, 1, 1), log(2, 2, 1, 2)], LOGS)
    row = executive.downtime_per_order(logs).first()
    assert (row.total_orders_logged, row.avg_downtime_minutes_per_order) == (2, 1)


def test_interval_counts_boundaries(spark):
    rows = [
        (1, 1, "Preventive", TS(2024, 1, 1, 23, 59), None, Decimal("1.00"), "Completed"),
        (2, 1, "Preventive", TS(2024, 1, 2, 0, 1), None, Decimal("1.00"), "Completed"),
    ]
    m = spark.createDataFrame(rows, MAINT)
    assert machines.maintenance_intervals(m).first().days_since_prior_maintenance == 1
    mtbm = machines.mean_time_between_maintenance(m).first()
    assert (mtbm.maintenance_events, mtbm.mean_time_between_maintenance_hours) == (1, Decimal("1.00"))


def test_equal_output_quartiles_and_ranks(spark):
    logs = spark.createDataFrame([log(i, i, i, 0) for i in range(1, 6)], LOGS)
    out = machines.machine_output_quartiles(logs).orderBy("machine_id").collect()
    assert [r.performance_quartile for r in out] == [1, 1, 2, 3, 4]
    assert {r.output_rank for r in out} == {1}


def test_prior_month_skips_gaps(spark):
    rows = [
        (1, D(2024, 1, 5), Decimal("10.000"), Decimal("10.000")),
        (2, D(2024, 3, 5), Decimal("20.000"), Decimal("15.000")),
    ]
    orders = spark.createDataFrame(rows, "production_order_id long, scheduled_start_date date, planned_quantity decimal(14,3), actual_quantity decimal(14,3)")
    march = executive.monthly_production_growth(orders).collect()[1]
    assert march.prior_month_actual_quantity == Decimal("10.000")
    assert march.mom_growth_percentage == Decimal("50.00")


def test_risk_class_pairs_without_materialising(spark):
    logs = spark.createDataFrame([log(1, 1, 1, 10), log(2, 2, 1, 20)], LOGS)
    readings = spark.createDataFrame(
        [(1, TS(2024, 1, 1), None, None, 0), (1, TS(2024, 1, 1), None, None, 1), (1, TS(2024, 1, 1), None, None, 0)], READINGS
    )
    paired = machines.machine_risk_class(logs, readings).first()
    plain = machines.machine_risk_class(logs, readings, fan_out=False).first()
    assert (paired.total_downtime_minutes, paired.total_anomalies) == (90, 2)
    assert (plain.total_downtime_minutes, plain.total_anomalies) == (30, 1)


def test_scrap_tier_uses_unrounded_rate(spark):
    logs = spark.createDataFrame([log(1, 1, 1, 0, units="95.004", scrap="4.996")], LOGS)
    orders = spark.createDataFrame([(1, 7)], "production_order_id long, item_id long")
    items = spark.createDataFrame([(7, "Bracket", "Component")], "item_id long, item_name string, item_category string")
    row = production.scrap_by_product(logs, orders, items).first()
    assert (row.scrap_rate_percentage, row.scrap_risk_category) == (Decimal("5.00"), "Within Tolerance")


def test_no_delivered_shipments(spark):
    ships = spark.createDataFrame(
        [(1, "InTransit", None, None)], "shipment_id long, status string, estimated_arrival_date date, actual_arrival_date date"
    )
    row = executive.on_time_delivery_rate(ships).first()
    assert tuple(row) == (0, None, None)


def test_idle_machine_in_outer_reports_only(spark):
    ms = spark.createDataFrame([(1, "M1", "Mill", "CNC", "Operational"), (2, "M2", "Idle", "CNC", "Idle")], MACHINES)
    logs = spark.createDataFrame([log(1, 1, 1, 5)], LOGS)
    readings = spark.createDataFrame([(1, TS(2024, 1, 1), Decimal("60.000"), Decimal("2.000"), 0)], READINGS)
    maint = spark.createDataFrame([(1, 1, "Preventive", TS(2025, 12, 1), None, Decimal("10.00"), "Completed")], MAINT)
    risk = {r.machine_id: r for r in machines.predictive_maintenance_risk(ms, readings, maint).collect()}
    assert risk[2].predictive_maintenance_risk_tier == "Critical - Never Serviced"
    assert risk[2].anomaly_rate_percentage == Decimal("0.00")
    assert {r.machine_id for r in machines.latest_maintenance(ms, maint).collect()} == {1, 2}
    wc = {r.machine_id: r for r in machines.work_center_summary(ms, logs, maint).collect()}
    assert wc[2].capacity_utilization_percentage is None and wc[2].total_maintenance_events == 0
    assert {r.machine_id for r in machines.machine_utilization(logs, ms).collect()} == {1}
    assert {r.machine_id for r in machines.process_stability(readings, ms).collect()} == {1}


def test_over_receipt_tiers(spark):
    lines = spark.createDataFrame(
        [(1, 1, 5, Decimal("100.000"), Decimal("110.000"))],
        "purchase_order_line_id long, purchase_order_id long, item_id long, quantity_ordered decimal(14,3), quantity_received decimal(14,3)",
    )
    orders = spark.createDataFrame([(1, "Received")], "purchase_order_id long, status string")
    assert procurement.line_fulfillment(lines, orders).first().fulfillment_status == "Fully Received"
    assert procurement.order_fulfillment(lines).first().fulfillment_status == "Nearly Complete"


def test_zero_stock_rules_differ_by_report(spark):
    items = spark.createDataFrame(
        [(1, "I1", "Item", "Component", Decimal("0.000"), Decimal("0.000"), Decimal("5.00"), "A1")],
        "item_id long, item_code string, item_name string, item_category string, quantity_on_hand decimal(14,3), "
        "reorder_level decimal(14,3), unit_cost decimal(14,2), warehouse_location string",
    )
    lines = spark.createDataFrame([(1, Decimal("3.000"))], "item_id long, quantity_received decimal(14,3)")
    assert inventory.reorder_priority(items).first().inventory_status == "Critical"
    assert inventory.inventory_turnover(items, lines).first().inventory_turnover_ratio is None


def test_carrier_nulls_relabelled_after_grouping(spark):
    rows = [
        (1, None, "Delivered", D(2024, 1, 1), D(2024, 1, 3), D(2024, 1, 3)),
        (2, "Unknown", "Delivered", D(2024, 1, 1), D(2024, 1, 3), D(2024, 1, 4)),
    ]
    ships = spark.createDataFrame(
        rows, "shipment_id long, carrier string, status string, shipment_date date, estimated_arrival_date date, actual_arrival_date date"
    )
    out = customers.carrier_on_time(ships).collect()
    assert [r.carrier for r in out] == ["Unknown", "Unknown"]


def test_shipment_timeline_sequences_per_customer(spark):
    rows = [(1, i, D(2024, 1, 1 + (i % 5)), Decimal("1.000")) for i in range(1, 41)] + [(2, 100, D(2024, 2, 1), Decimal("1.000"))]
    ships = spark.createDataFrame(rows, "customer_id long, shipment_id long, shipment_date date, shipped_quantity decimal(14,3)")
    out = customers.customer_shipment_timeline(ships.repartition(7)).collect()
    first = sorted((r for r in out if r.customer_id == 1), key=lambda r: r.shipment_sequence)
    assert [r.shipment_sequence for r in first] == list(range(1, 41))
    keys = [(r.shipment_date, r.shipment_id) for r in first]
    assert keys == sorted(keys)
    assert first[0].previous_shipment_date is None
    assert all(b.previous_shipment_date == a.shipment_date for a, b in zip(first, first[1:]))


def test_quarterly_backlog_with_a_gap(spark):
    rows = [
        (D(2024, 1, 1), "Scheduled"), (D(2024, 3, 31), "InProgress"), (D(2024, 2, 1), "Completed"),
        (D(2024, 4, 1), "Cancelled"), (D(2024, 4, 2), None), (D(2025, 10, 1), "Scheduled"),
    ]
    orders = spark.createDataFrame(rows, "scheduled_start_date date, status string")
    assert [tuple(r) for r in executive.quarterly_backlog(orders).collect()] == [
        (2024, 1, 2, 3, None, None),
        (2024, 2, 0, 2, 2, -2),
        (2025, 4, 1, 1, 0, 1),
    ]


def test_means_of_very_large_totals(spark):
    totals = spark.createDataFrame([(Decimal(10) ** 18 + 5, 8)], "t decimal(24,0), n long")
    assert totals.select(mean_half_up("t", "n", 2, "decimal(24,2)")).first()[0] == Decimal("125000000000000000.63")
