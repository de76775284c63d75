"""KPI table on hand-built enriched rows."""

from __future__ import annotations

from decimal import Decimal

from millwright.operators.kpis import KPI_ORDER, kpi_summary


def _tables(spark, *, delayed: bool):
    po = spark.createDataFrame(
        [(1, 1 if delayed else 0, 30.0 if delayed else 0.0, 0.5)] + [(i, 0, 0.0, 1.0) for i in range(2, 5)],
        "production_order_id long, is_delayed int, production_delay_minutes double, completion_rate double",
    )
    logs = spark.createDataFrame(
        [(0.9, 0.01, 1, Decimal("10.000"), Decimal("1.000"))],
        "machine_utilization_rate double, scrap_rate double, downtime_flag int, units_produced decimal(14,3), units_scrapped decimal(14,3)",
    )
    qi = spark.createDataFrame([(1, 0), (0, 3)], "inspection_passed int, defect_count int")
    machines = spark.createDataFrame([(1,)] * 4 + [(0,)] * 31, "maintenance_overdue int")
    maint = spark.createDataFrame([(Decimal("10.00"), 1), (Decimal("20.00"), 0)], "cost decimal(12,2), is_unplanned int")
    pos = spark.createDataFrame([(1, Decimal("1.00"))] * 192 + [(0, Decimal("1.00"))] * 208, "supplier_delay int, total_amount decimal(16,2)")
    items = spark.createDataFrame(
        [("Shortage", 1.25)] * 36 + [("Low", 1.25)] * 34 + [("Adequate", 1.25)] * 180, "inventory_status string, inventory_value double"
    )
    ships = spark.createDataFrame([(1,), (0,), (None,)], "on_time_delivery int")
    return po, logs, qi, machines, maint, pos, items, ships


def test_kpi_values_and_order(spark):
    out = kpi_summary(*_tables(spark, delayed=True)).collect()
    assert [r.kpi_name for r in out] == [n for n, _ in KPI_ORDER]
    got = {r.kpi_name: (r.kpi_value, r.unit) for r in out}
    assert got["MaintenanceOverdueRate"] == (11.43, "%")
    assert got["SupplierDelayRate"] == (48.0, "%")
    assert got["InventoryShortageRate"] == (14.4, "%")
    assert got["TotalInventoryValue"] == (312.5, "USD")
    assert got["TotalPurchaseSpend"] == (400.0, "USD")
    assert got["OnTimeShipmentRate"] == (50.0, "%")
    assert got["AverageProductionDelayMinutes"] == (30.0, "minutes")
    assert got["OnTimeProductionRate"] == (75.0, "%")
    assert got["AverageCompletionRate"] == (87.5, "%")


def test_average_delay_is_null_without_delayed_orders(spark):
    got = {r.kpi_name: r.kpi_value for r in kpi_summary(*_tables(spark, delayed=False)).collect()}
    assert got["AverageProductionDelayMinutes"] is None
