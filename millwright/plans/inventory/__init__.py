"""Inventory reports: turnover, aging, reorder priority and stock value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions import AS_OF, as_of_date, day_boundaries, mean_half_up
from millwright.sources.tables import PlantTables

_ITEM = ["item_id", "item_code", "item_name", "item_category"]


def _value() -> F.Column:
    """Unrounded stock value of an item row."""
    return F.col("quantity_on_hand") * F.col("unit_cost")


def inventory_turnover(inventory_items: DataFrame, purchase_order_lines: DataFrame) -> DataFrame:
    """Received quantity against stock on hand for every item."""
    received = purchase_order_lines.groupBy("item_id").agg(
        F.sum("quantity_received").alias("total_quantity_received")
    )
    joined = inventory_items.select(*_ITEM, "quantity_on_hand").join(received, "item_id", "left")
    on_hand = F.col("quantity_on_hand")
    got = F.coalesce(F.col("total_quantity_received"), F.lit(0)).cast("decimal(20,3)")
    ratio = F.when(on_hand != 0, got / on_hand.cast("decimal(20,3)"))
    return joined.select(
        *_ITEM,
        "quantity_on_hand",
        "total_quantity_received",
        F.round(ratio, 2).cast("decimal(18,2)").alias("inventory_turnover_ratio"),
    ).orderBy(F.col("inventory_turnover_ratio").desc_nulls_last(), "item_id")


def inventory_aging(inventory_items: DataFrame, as_of=AS_OF) -> DataFrame:
    """Age of each item since creation, with age quartile and age band.

    The item master keeps its size as the plant grows, so one ordered window
    over it is cheap.
    """
    age = day_boundaries("created_at", as_of_date(as_of))
    aged = inventory_items.select(*_ITEM, "created_at", age.alias("inventory_age_days"))
    a = F.col("inventory_age_days")
    quartile = F.ntile(4).over(Window.orderBy(a.desc_nulls_last(), F.col("item_id")))
    band = (
        F.when(a > 730, "Aged > 2 Years")
        .when(a > 365, "Aged 1-2 Years")
        .when(a > 180, "Aged 6-12 Months")
        .otherwise("Recent (< 6 Months)")
    )
    return aged.withColumns({"aging_quartile": quartile, "aging_category": band}).orderBy(
        a.desc_nulls_last(), "item_id"
    )


def items_never_ordered(inventory_items: DataFrame, purchase_order_lines: DataFrame) -> DataFrame:
    """Items that appear on no purchase order line."""
    return (
        inventory_items.join(purchase_order_lines.select("item_id"), "item_id", "left_anti")
        .select(*_ITEM, "quantity_on_hand", "warehouse_location")
        .orderBy(F.col("quantity_on_hand").desc_nulls_last(), "item_id")
    )


def reorder_priority(inventory_items: DataFrame) -> DataFrame:
    """Shortage against reorder level per item with a status and priority rank."""
    q, r = F.col("quantity_on_hand"), F.col("reorder_level")
    status = (
        F.when(q <= 0, "Critical")
        .when(q < r, "Reorder Immediately")
        .when(q <= r * F.lit(1.2).cast("decimal(2,1)"), "Monitor")
        .otherwise("Healthy")
    )
    shortage = (r - q).alias("quantity_shortage")
    out = inventory_items.select(
        *_ITEM, "quantity_on_hand", "reorder_level", shortage, status.alias("inventory_status")
    )
    rank = F.dense_rank().over(Window.orderBy(F.col("quantity_shortage").desc_nulls_last()))
    return out.withColumn("reorder_priority_rank", rank).orderBy("reorder_priority_rank", "item_id")


def inventory_value_by_category(inventory_items: DataFrame) -> DataFrame:
    """Items, units and stock value per category, ranked by value."""
    per_category = inventory_items.groupBy("item_category").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("quantity_on_hand").alias("total_units"),
        F.sum(_value()).alias("_value"),
    )
    rank = F.rank().over(Window.orderBy(F.col("_value").desc_nulls_last()))
    return per_category.select(
        "item_category",
        "total_items",
        "total_units",
        F.round("_value", 2).cast("decimal(38,2)").alias("inventory_value"),
        rank.alias("value_rank"),
    ).orderBy("value_rank", "item_category")


def warehouse_distribution(inventory_items: DataFrame) -> DataFrame:
    """Items, units, mean unit cost and stock value per warehouse location."""
    per_location = inventory_items.groupBy("warehouse_location").agg(
        F.count(F.lit(1)).alias("number_of_items"),
        F.sum("quantity_on_hand").alias("total_units_stored"),
        mean_half_up(F.sum("unit_cost"), F.count("unit_cost"), 2).alias("average_unit_cost"),
        F.round(F.sum(_value()), 2).cast("decimal(38,2)").alias("warehouse_inventory_value"),
    )
    return per_location.orderBy(
        F.col("warehouse_inventory_value").desc_nulls_last(),
        F.col("warehouse_location").asc_nulls_last(),
    )


def top_items_by_value(inventory_items: DataFrame, top: int = 20) -> DataFrame:
    """The items of highest stock value, ranked."""
    valued = inventory_items.withColumn("_value", _value())
    best = valued.orderBy(F.col("_value").desc_nulls_last(), F.col("item_id")).limit(top)
    rank = F.rank().over(Window.orderBy(F.col("_value").desc_nulls_last()))
    return best.select(
        *_ITEM,
        "quantity_on_hand",
        "unit_cost",
        F.round("_value", 2).cast("decimal(30,2)").alias("total_inventory_value"),
        rank.alias("inventory_value_rank"),
    )


def _supplier_stock(suppliers: DataFrame, inventory_items: DataFrame) -> DataFrame:
    per_supplier = inventory_items.groupBy(
        F.col("primary_supplier_id").alias("supplier_id")
    ).agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("quantity_on_hand").alias("total_units"),
        F.sum(_value()).alias("_value"),
    )
    return per_supplier.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")


def supplier_inventory_value(suppliers: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Items, units and stock value per primary supplier, dense-ranked by value."""
    stock = _supplier_stock(suppliers, inventory_items)
    rank = F.dense_rank().over(Window.orderBy(F.col("_value").desc_nulls_last()))
    return stock.select(
        "supplier_id",
        "supplier_name",
        F.col("_items").alias("total_items"),
        "total_units",
        F.round("_value", 2).cast("decimal(38,2)").alias("inventory_value"),
        rank.alias("supplier_rank"),
    ).orderBy("supplier_rank", "supplier_id")


def supplier_concentration(suppliers: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Items, units and stock value per primary supplier, dense-ranked by item count."""
    stock = _supplier_stock(suppliers, inventory_items)
    rank = F.dense_rank().over(Window.orderBy(F.col("_items").desc()))
    return stock.select(
        "supplier_id",
        "supplier_name",
        F.col("_items").alias("number_of_items"),
        "total_units",
        F.round("_value", 2).cast("decimal(38,2)").alias("inventory_value"),
        rank.alias("supplier_concentration_rank"),
    ).orderBy("supplier_concentration_rank", "supplier_id")


def run_inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return inventory_turnover(t.inventory_items, t.purchase_order_lines)


def run_inventory_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_aging(PlantTables(spark, data_dir).inventory_items)


def run_items_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return items_never_ordered(t.inventory_items, t.purchase_order_lines)


def run_reorder_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder_priority(PlantTables(spark, data_dir).inventory_items)


def run_inventory_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_value_by_category(PlantTables(spark, data_dir).inventory_items)


def run_warehouse_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_distribution(PlantTables(spark, data_dir).inventory_items)


def run_top_items_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_items_by_value(PlantTables(spark, data_dir).inventory_items)


def run_supplier_inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return supplier_inventory_value(t.suppliers, t.inventory_items)


def run_supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return supplier_concentration(t.suppliers, t.inventory_items)
