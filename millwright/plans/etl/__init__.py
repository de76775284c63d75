"""Batch ETL jobs: clean, enrich, summarise and write the curated plant tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import features as fe
from millwright.operators.cleaning import clean_table, cleaning_report, coercion_report, union_all
from millwright.operators.kpis import kpi_summary
from millwright.session import run_dir
from millwright.sources.csv import read_raw_csv
from millwright.sources.tables import CONTRACTS, LOAD_ORDER, PlantTables, read_table

# Key column and the columns each enrichment adds, as its job reports them.
ENRICHED_COLUMNS = {
    "inventory_items": ("item_id", ["inventory_status", "inventory_value"]),
    "purchase_orders": (
        "purchase_order_id",
        ["days_to_expected_delivery", "supplier_delay_days", "supplier_delay"],
    ),
    "purchase_order_lines": (
        "purchase_order_line_id",
        ["line_total", "received_rate", "fully_received"],
    ),
    "machines": (
        "machine_id",
        ["last_maintenance_date", "days_since_last_maintenance", "maintenance_overdue"],
    ),
    "production_orders": (
        "production_order_id",
        [
            "actual_finish_time",
            "production_delay_minutes",
            "is_delayed",
            "quantity_variance",
            "completion_rate",
        ],
    ),
    "production_logs": (
        "production_log_id",
        ["production_duration_hours", "downtime_flag", "machine_utilization_rate", "scrap_rate"],
    ),
    "quality_inspections": ("inspection_id", ["inspection_passed"]),
    "maintenance_logs": ("maintenance_log_id", ["maintenance_duration_hours", "is_unplanned"]),
    "shipments": ("shipment_id", ["shipment_delay_days", "on_time_delivery"]),
}

CLEANING_REPORT_TABLES = ("sensor_readings", "production_orders", "production_logs", "shipments")


def enrich_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply the nine enrichments; the other tables pass through."""
    out = dict(tables)
    out["inventory_items"] = fe.enrich_inventory(tables["inventory_items"])
    out["purchase_orders"] = fe.enrich_purchase_orders(tables["purchase_orders"])
    out["purchase_order_lines"] = fe.enrich_purchase_lines(tables["purchase_order_lines"])
    out["machines"] = fe.enrich_machines(tables["machines"], tables["maintenance_logs"])
    out["production_orders"] = fe.enrich_production_orders(
        tables["production_orders"], tables["production_logs"]
    )
    out["production_logs"] = fe.enrich_production_logs(tables["production_logs"])
    out["quality_inspections"] = fe.enrich_inspections(tables["quality_inspections"])
    out["maintenance_logs"] = fe.enrich_maintenance(tables["maintenance_logs"])
    out["shipments"] = fe.enrich_shipments(tables["shipments"])
    return out


def kpis_of(enriched: dict[str, DataFrame]) -> DataFrame:
    return kpi_summary(
        enriched["production_orders"],
        enriched["production_logs"],
        enriched["quality_inspections"],
        enriched["machines"],
        enriched["maintenance_logs"],
        enriched["purchase_orders"],
        enriched["inventory_items"],
        enriched["shipments"],
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a folder of this run and read it back.

    The read-back starts a fresh lineage, so later steps reuse the stored
    result instead of recomputing it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_raw(spark: SparkSession, data_dir: str, name: str, source_format: str = "parquet") -> DataFrame:
    """One raw table with its input order: Parquet ``<name>.parquet`` or CSV ``<name>.csv``."""
    if source_format == "csv":
        return read_raw_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", CONTRACTS[name])
    return read_table(spark, data_dir, name, with_input_order=True)


def clean_one(spark: SparkSession, data_dir: str, name: str, source_format: str = "parquet") -> DataFrame:
    """Read one raw table and clean it."""
    return clean_table(read_raw(spark, data_dir, name, source_format), CONTRACTS[name])


def run_clean_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw sensor readings and write the cleaned table."""
    out = run_dir(spark, "clean_sensor_readings")
    return write_table(clean_one(spark, data_dir, "sensor_readings"), f"{out}/sensor_readings")


def run_clean_production_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw production orders and write the cleaned table."""
    out = run_dir(spark, "clean_production_orders")
    return write_table(clean_one(spark, data_dir, "production_orders"), f"{out}/production_orders")


def _enriched_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    key, added = ENRICHED_COLUMNS[name]
    if name == "machines":
        enriched = fe.enrich_machines(t.machines, t.maintenance_logs)
    elif name == "production_orders":
        enriched = fe.enrich_production_orders(t.production_orders, t.production_logs)
    else:
        enriched = _SINGLE_TABLE_ENRICHMENTS[name](t.table(name))
    return enriched.select(key, *added)


_SINGLE_TABLE_ENRICHMENTS = {
    "inventory_items": fe.enrich_inventory,
    "purchase_orders": fe.enrich_purchase_orders,
    "purchase_order_lines": fe.enrich_purchase_lines,
    "production_logs": fe.enrich_production_logs,
    "quality_inspections": fe.enrich_inspections,
    "maintenance_logs": fe.enrich_maintenance,
    "shipments": fe.enrich_shipments,
}


def run_enrich_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched_view(spark, data_dir, "inventory_items")


def run_enrich_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched_view(spark, data_dir, "purchase_orders")


def run_enrich_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched_view(spark, data_dir, "purchase_order_lines")


def run_enrich_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched_view(spark, data_dir, "machines")


def run_enrich_production_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched_view(spark, data_dir, "production_orders")


def run_enrich_production_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched_view(spark, data_dir, "production_logs")


def run_enrich_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched_view(spark, data_dir, "quality_inspections")


def run_enrich_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched_view(spark, data_dir, "maintenance_logs")


def run_enrich_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched_view(spark, data_dir, "shipments")


def run_plant_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs over the enriched raw rows (repeats count), written as a table."""
    t = PlantTables(spark, data_dir)
    needed = set(LOAD_ORDER) - {"customers", "suppliers", "sensor_readings"}
    enriched = enrich_all({n: t.table(n) for n in LOAD_ORDER if n in needed})
    out = run_dir(spark, "plant_kpi_summary")
    return write_table(kpis_of(enriched).coalesce(1), f"{out}/kpi_summary")


def run_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning fills and removes in the four largest feeds."""
    t = PlantTables(spark, data_dir)
    return union_all([cleaning_report(n, t.table(n)) for n in CLEANING_REPORT_TABLES])


def run_etl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    source_format: str = "parquet",
    report: bool = True,
) -> DataFrame:
    """Clean every table, write it, enrich nine, write them, then the KPI table.

    ``source_format`` is ``parquet`` or ``csv`` (headed text feeds, typed by
    the contracts). With ``report`` the run also writes what cleaning changes
    (values that fail to parse, fills, exact and key repeats) per table and
    column to ``<out_dir>/reports/cleaning``. Returns one row per written
    table: its name, cleaned and curated row counts and where it was written.
    """
    if report:
        frames = []
        for name in LOAD_ORDER:
            raw = read_raw(spark, data_dir, name, source_format)
            visible = raw.select(*[c for c in raw.columns if not c.startswith("_")])
            frames.append(coercion_report(name, visible, CONTRACTS[name]))
            frames.append(cleaning_report(name, visible))
        write_table(union_all(frames).coalesce(1), f"{out_dir}/reports/cleaning")
    curated: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        cleaned = clean_one(spark, data_dir, name, source_format)
        curated[name] = write_table(cleaned, f"{out_dir}/cleaned/{name}")
    enriched = enrich_all(curated)
    stored: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        stored[name] = write_table(enriched[name], f"{out_dir}/curated/{name}")
    kpis = write_table(kpis_of(stored).coalesce(1), f"{out_dir}/curated/kpi_summary")
    rows = [
        (name, curated[name].count(), stored[name].count(), f"{out_dir}/curated/{name}")
        for name in LOAD_ORDER
    ]
    rows.append(("kpi_summary", None, kpis.count(), f"{out_dir}/curated/kpi_summary"))
    return spark.createDataFrame(
        rows, "table_name string, cleaned_rows bigint, curated_rows bigint, path string"
    )


def run_plant_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch ETL into a new folder of the shared checkpoint area."""
    return run_etl(spark, data_dir, run_dir(spark, "plant_etl_run"))

