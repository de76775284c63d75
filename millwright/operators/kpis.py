"""The eighteen plant KPIs as one long table ``(kpi_name, kpi_value, unit)``.

Each source table is aggregated once. Rates are unweighted means of the
enriched row values, so they differ from the ratio-of-sums reports. Rounded
features are averaged and summed as decimals, which keeps the totals exact
and independent of row order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions import half_even

# (name, unit) of the KPIs in their reporting order.
KPI_ORDER = (
    ("OnTimeProductionRate", "%"),
    ("AverageProductionDelayMinutes", "minutes"),
    ("AverageCompletionRate", "%"),
    ("AverageMachineUtilizationRate", "%"),
    ("AverageScrapRate", "%"),
    ("DowntimeEventRate", "%"),
    ("TotalUnitsProduced", "units"),
    ("TotalUnitsScrapped", "units"),
    ("InspectionPassRate", "%"),
    ("TotalDefectsFound", "defects"),
    ("MaintenanceOverdueRate", "%"),
    ("AverageMaintenanceCost", "USD"),
    ("UnplannedMaintenanceRate", "%"),
    ("SupplierDelayRate", "%"),
    ("TotalPurchaseSpend", "USD"),
    ("InventoryShortageRate", "%"),
    ("TotalInventoryValue", "USD"),
    ("OnTimeShipmentRate", "%"),
)


def _dec(column: str, scale: int) -> Column:
    return F.col(column).cast(f"decimal(24,{scale})")


def _pct_mean(column: Column) -> Column:
    return F.avg(column) * 100


def _long(frame: DataFrame, values: dict[str, Column]) -> DataFrame:
    one_row = frame.agg(*[v.cast("double").alias(k) for k, v in values.items()])
    return one_row.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("kpi_name"), F.col(k).alias("kpi_value")) for k in values])
        ).alias("k")
    ).select("k.*")


def kpi_summary(
    production_orders: DataFrame,
    production_logs: DataFrame,
    quality_inspections: DataFrame,
    machines: DataFrame,
    maintenance_logs: DataFrame,
    purchase_orders: DataFrame,
    inventory_items: DataFrame,
    shipments: DataFrame,
) -> DataFrame:
    """KPIs from enriched tables (the outputs of the ``enrich_*`` operators)."""
    parts = [
        _long(
            production_orders,
            {
                "OnTimeProductionRate": (1 - F.avg("is_delayed")) * 100,
                "AverageProductionDelayMinutes": F.avg(
                    F.when(F.col("is_delayed") == 1, _dec("production_delay_minutes", 2))
                ),
                "AverageCompletionRate": _pct_mean(_dec("completion_rate", 4)),
            },
        ),
        _long(
            production_logs,
            {
                "AverageMachineUtilizationRate": _pct_mean(_dec("machine_utilization_rate", 4)),
                "AverageScrapRate": _pct_mean(_dec("scrap_rate", 4)),
                "DowntimeEventRate": _pct_mean(F.col("downtime_flag")),
                "TotalUnitsProduced": F.sum("units_produced"),
                "TotalUnitsScrapped": F.sum("units_scrapped"),
            },
        ),
        _long(
            quality_inspections,
            {
                "InspectionPassRate": _pct_mean(F.col("inspection_passed")),
                "TotalDefectsFound": F.sum("defect_count"),
            },
        ),
        _long(machines, {"MaintenanceOverdueRate": _pct_mean(F.col("maintenance_overdue"))}),
        _long(
            maintenance_logs,
            {
                "AverageMaintenanceCost": F.avg("cost"),
                "UnplannedMaintenanceRate": _pct_mean(F.col("is_unplanned")),
            },
        ),
        _long(
            purchase_orders,
            {
                "SupplierDelayRate": _pct_mean(F.col("supplier_delay")),
                "TotalPurchaseSpend": F.sum("total_amount"),
            },
        ),
        _long(
            inventory_items,
            {
                "InventoryShortageRate": _pct_mean(
                    F.col("inventory_status").isin("Shortage", "OutOfStock").cast("int")
                ),
                "TotalInventoryValue": F.sum(_dec("inventory_value", 2).cast("decimal(38,2)")),
            },
        ),
        _long(shipments, {"OnTimeShipmentRate": _pct_mean(F.col("on_time_delivery"))}),
    ]
    values = reduce(lambda a, b: a.unionByName(b), parts)
    order = F.create_map(*[x for i, (n, _) in enumerate(KPI_ORDER) for x in (F.lit(n), F.lit(i))])
    units = F.create_map(*[x for n, u in KPI_ORDER for x in (F.lit(n), F.lit(u))])
    return values.select(
        "kpi_name",
        half_even("kpi_value", 2).alias("kpi_value"),
        units[F.col("kpi_name")].alias("unit"),
        order[F.col("kpi_name")].alias("_order"),
    ).orderBy("_order").drop("_order")
