"""Order table steps: recomputed purchase order totals and shippable-order samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.sources.tables import INPUT_FILE, INPUT_ROW


def backfill_order_totals(purchase_orders: DataFrame, purchase_order_lines: DataFrame) -> DataFrame:
    """Each order row with ``total_amount`` = sum of its lines' totals rounded to cents.

    Lines are summed per order before the join; repeated line rows count
    each time, lines with a NULL factor add nothing, orders without lines get 0.
    """
    line_total = F.round(F.col("quantity_ordered") * F.col("unit_price"), 2)
    totals = purchase_order_lines.groupBy("purchase_order_id").agg(
        F.sum(line_total).alias("_total")
    )
    joined = purchase_orders.join(totals, "purchase_order_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(26,2)").alias("total_amount")
    return joined.select(
        *[total if c == "total_amount" else F.col(c) for c in purchase_orders.columns if not c.startswith("_")]
    )


def sample_shippable_orders(production_orders: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """A seeded sample of up to ``n`` distinct production orders eligible for shipment.

    Eligible: orders with a Completed row that has a customer; with fewer
    than ``n`` of those, every order with a customer. The sample is the
    ``n`` ids of smallest seeded hash (a distributed top-k), each with the
    customer of its first row in input order (``_input_file``/``_input_row``).
    Only the rows of the chosen orders are grouped.
    """
    has_customer = F.col("customer_id").isNotNull()
    completed = production_orders.filter(has_customer & (F.col("status") == "Completed"))
    eligible_ids = completed.select("production_order_id").distinct()
    if eligible_ids.count() < n:
        eligible_ids = production_orders.filter(has_customer).select("production_order_id").distinct()
    chosen = (
        eligible_ids.withColumn("_h", F.xxhash64(F.lit(seed), F.col("production_order_id")))
        .orderBy("_h", "production_order_id")
        .limit(n)
        .select("production_order_id")
    )
    rows = production_orders.join(F.broadcast(chosen), "production_order_id")
    first = F.min_by("customer_id", F.struct(F.col(INPUT_FILE), F.col(INPUT_ROW)))
    return rows.groupBy("production_order_id").agg(first.alias("customer_id")).orderBy("production_order_id")
