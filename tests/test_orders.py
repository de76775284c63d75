"""Purchase order totals and shippable-order samples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from millwright.operators.orders import backfill_order_totals, sample_shippable_orders
from millwright.sources.tables import read_table


def test_backfill_totals(spark):
    orders = spark.createDataFrame([(1, Decimal("9.99")), (1, Decimal("9.99")), (2, Decimal("5.00"))], "purchase_order_id long, total_amount decimal(16,2)")
    lines = spark.createDataFrame(
        [(1, Decimal("3.000"), Decimal("0.33")), (1, Decimal("3.000"), Decimal("0.33")), (1, None, Decimal("1.00")), (1, Decimal("1.005"), Decimal("1.00"))],
        "purchase_order_id long, quantity_ordered decimal(14,3), unit_price decimal(14,2)",
    )
    got = sorted((r.purchase_order_id, r.total_amount) for r in backfill_order_totals(orders, lines).collect())
    assert got == [(1, Decimal("2.99")), (1, Decimal("2.99")), (2, Decimal("0.00"))]


def test_sample_is_seeded_distinct_and_eligible(spark, medium_dir):
    orders = read_table(spark, medium_dir, "production_orders", with_input_order=True)
    a = sample_shippable_orders(orders, n=50, seed=7).collect()
    b = sample_shippable_orders(orders.repartition(5), n=50, seed=7).collect()
    assert a == b and len(a) == 50 and len({r.production_order_id for r in a}) == 50
    eligible = {
        r.production_order_id
        for r in orders.filter((F.col("status") == "Completed") & F.col("customer_id").isNotNull()).collect()
    }
    assert {r.production_order_id for r in a} <= eligible


def test_sample_falls_back_when_few_completed(spark, small_dir):
    orders = read_table(spark, small_dir, "production_orders", with_input_order=True)
    n = orders.filter(F.col("customer_id").isNotNull()).select("production_order_id").distinct().count()
    got = sample_shippable_orders(orders, n=10_000)
    assert got.count() == n
