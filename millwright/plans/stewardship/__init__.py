"""Stewardship jobs: data-quality audit, publishing, reference-aware deletes, table steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.orders import backfill_order_totals, sample_shippable_orders
from millwright.operators.quality import audit_summary, audit_tables, delete_with_references
from millwright.operators.quarantine import quarantine_tables
from millwright.session import run_dir
from millwright.sources.publish import publish_tables
from millwright.sources.tables import FEEDS, LOAD_ORDER, PlantTables, read_table


def run_plant_data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract violation of the twelve plant tables: (table_name, rule, row_key, rows)."""
    t = PlantTables(spark, data_dir)
    return audit_tables({name: t.table(name) for name in LOAD_ORDER})


def run_plant_data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract violations counted per table and rule."""
    return audit_summary(run_plant_data_quality_audit(spark, data_dir))


def run_publish_plant_tables(
    spark: SparkSession, data_dir: str, target: str | None = None, reload: bool = False
) -> DataFrame:
    """Publish the twelve tables to ``target`` (a new folder by default) and report the counts.

    Tables that ``target`` already holds are skipped unless ``reload`` is set.
    """
    t = PlantTables(spark, data_dir)
    target = target or run_dir(spark, "publish_plant_tables")
    return publish_tables(spark, {name: t.table(name) for name in LOAD_ORDER}, target, reload=reload)


def run_quarantine_plant_feeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the raw tables into rows fit to publish and quarantined ones, under ``target``."""
    tables = {name: read_table(spark, data_dir, name, with_input_order=True) for name in FEEDS}
    return quarantine_tables(tables, FEEDS, target or run_dir(spark, "quarantine_plant_feeds"))


def run_delete_with_references(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete cancelled production orders with their logs and inspections.

    Orders that have been shipped stay. Writes the tables that change to
    ``target`` (a new folder by default) and returns the rows per table and action.
    """
    t = PlantTables(spark, data_dir)
    tables = {name: t.table(name) for name in LOAD_ORDER}
    cancelled = tables["production_orders"].filter(F.col("status") == "Cancelled")
    left, summary = delete_with_references(tables, "production_orders", cancelled)
    target = target or run_dir(spark, "delete_with_references")
    for name, table in left.items():
        if table is not tables[name]:
            table.write.parquet(f"{target}/{name}")
    return summary


def run_backfill_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return backfill_order_totals(t.purchase_orders, t.purchase_order_lines)


def run_sample_shippable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = PlantTables(spark, data_dir).table("production_orders", with_input_order=True)
    return sample_shippable_orders(orders)
