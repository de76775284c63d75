"""Cleaning against a brute-force pandas version on the odd tables, and on hand-built rows."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from millwright.operators import cleaning
from millwright.operators.cleaning import (
    clean_table,
    cleaning_report,
    coerce_dates,
    coerce_flag,
    coerce_numeric,
    coercion_report,
    drop_key_duplicates,
    null_tokens_to_null,
)
from millwright.plans import etl
from millwright.sources.tables import CONTRACTS, read_table

MEASURES = ["temperature", "vibration", "pressure", "rpm", "power_kw"]


def _brute_force_sensor(path: str) -> pd.DataFrame:
    raw = pq.read_table(path).to_pandas()
    for c in MEASURES:
        values = raw[c].dropna().astype(float)
        median = float(values.median()) if len(values) else 0.0
        raw[c] = raw[c].astype(float).fillna(median)
    raw["is_anomaly"] = raw["is_anomaly"].fillna(0).astype(int)
    raw = raw.drop_duplicates()
    return raw.drop_duplicates(subset=["reading_id"], keep="first")


def test_clean_sensor_readings_matches_brute_force(spark, odd_dir):
    expected = _brute_force_sensor(f"{odd_dir}/sensor_readings.parquet")
    got = etl.run_clean_sensor_readings(spark, odd_dir).toPandas()
    assert len(got) == len(expected) == got["reading_id"].nunique()
    merged = got.merge(expected, on="reading_id", suffixes=("", "_x"))
    assert len(merged) == len(expected)
    for c in MEASURES:
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(merged[c], merged[f"{c}_x"]))
    assert (merged["is_anomaly"] == merged["is_anomaly_x"]).all()
    assert (merged["machine_id"] == merged["machine_id_x"]).all()


def test_clean_production_orders_rules(spark, odd_dir):
    raw = read_table(spark, odd_dir, "production_orders")
    cleaned = etl.run_clean_production_orders(spark, odd_dir)
    assert cleaned.count() == raw.select("production_order_id").distinct().count()
    nulls = cleaned.select(
        *[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in ["customer_id", "status", "priority", "planned_quantity"]]
    ).first()
    assert tuple(nulls) == (0, 0, 0, 0)
    filled = cleaned.join(raw.filter(F.col("priority").isNull()).select("production_order_id"), "production_order_id", "left_semi")
    assert {r.priority for r in filled.collect()} <= {"Medium"}


def test_first_row_in_input_order_survives_any_partitioning(spark, tmp_path):
    rows = [(5, 1, "first"), (5, 1, "second"), (6, 2, "only"), (5, 1, "third")]
    path = tmp_path / "feed"
    spark.createDataFrame(rows, "customer_id long, is_active int, customer_name string").coalesce(1).write.parquet(
        str(path / "customers.parquet")
    )
    for parts in (1, 3):
        raw = spark.read.parquet(str(path / "customers.parquet")).select(
            "*", F.col("_metadata.file_path").alias("_input_file"), F.col("_metadata.row_index").alias("_input_row")
        ).repartition(parts)
        got = {r.customer_id: r.customer_name for r in clean_table(raw, CONTRACTS["customers"]).collect()}
        assert got == {5: "first", 6: "only"}


def test_text_feed_coercion(spark):
    # made-up text values for the test: missing tokens, bad numbers and a bad date
    rows = [("None", "abc", "1.0", "2024-13-01", "true"), ("7", "2.5", "2", "2024-02-29", "0")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, f string")
    df = null_tokens_to_null(df)
    df = coerce_numeric(df, {"a": "bigint", "b": "decimal(14,3)", "c": "int"})
    df = coerce_dates(df, {"d": "date"})
    df = coerce_flag(df, ["f"])
    got = [tuple(r) for r in df.collect()]
    assert got[0][:3] == (None, None, 1) and got[0][3] is None and got[0][4] == 1
    assert got[1][:3] == (7, Decimal("2.500"), 2) and str(got[1][3]) == "2024-02-29" and got[1][4] == 0


def test_cleaning_report_counts(spark):
    rows = [(1, None), (1, None), (1, "x"), (2, "y")]
    df = spark.createDataFrame(rows, "reading_id long, note string")
    got = {(r.column_name, r.issue): r.rows for r in cleaning_report("t", df).collect()}
    assert got == {("note", "null_filled"): 2, ("*", "exact_duplicate"): 1, ("reading_id", "key_duplicate"): 1}


def test_clean_production_orders_matches_brute_force(spark, odd_dir):
    raw = pq.read_table(f"{odd_dir}/production_orders.parquet").to_pandas()
    zero = Decimal("0.000")
    raw["planned_quantity"] = raw.planned_quantity.where(raw.planned_quantity.notna(), zero)
    raw["actual_quantity"] = raw.actual_quantity.where(raw.actual_quantity.notna(), zero)
    raw["status"] = raw.status.fillna("Unknown")
    raw["priority"] = raw.priority.fillna("Medium")
    for c in ["production_order_number"]:
        raw[c] = raw[c].fillna("Unknown")
    for c in ["customer_id", "item_id"]:
        raw[c] = raw[c].fillna(0).astype("int64")
    expected = raw.drop_duplicates().drop_duplicates(subset=["production_order_id"], keep="first")
    got = etl.run_clean_production_orders(spark, odd_dir).toPandas()
    cols = ["production_order_id", "customer_id", "planned_quantity", "actual_quantity", "status", "priority"]
    a = sorted(map(tuple, got[cols].itertuples(index=False)))
    b = sorted(map(tuple, expected[cols].itertuples(index=False)))
    assert a == b


def test_coercion_report_counts_unparseable_text(spark):
    # made-up text feed rows: a bad number, a fractional id and a bad date
    rows = [("1", "2024-01-05", "1.5"), ("x", "2024-13-01", "2.0"), ("3.5", None, "abc")]
    df = spark.createDataFrame(rows, "machine_id string, installation_date string, machine_code string")
    got = {(r.column_name, r.issue): r.rows for r in coercion_report("machines", df, CONTRACTS["machines"]).collect()}
    assert got == {("machine_id", "failed_number"): 2, ("installation_date", "failed_date"): 1}


def test_keep_null_leaves_chosen_columns_unfilled(spark, tmp_path):
    rows = [(1, 10, None, "Pending"), (2, None, None, None)]
    path = str(tmp_path / "purchase_orders.parquet")
    spark.createDataFrame(rows, "purchase_order_id long, supplier_id long, total_amount decimal(16,2), status string").write.parquet(path)
    raw = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_input_file"), F.col("_metadata.row_index").alias("_input_row")
    )
    kept = {r.purchase_order_id: r for r in clean_table(raw, CONTRACTS["purchase_orders"], keep_null=["supplier_id", "status"]).collect()}
    filled = {r.purchase_order_id: r for r in clean_table(raw, CONTRACTS["purchase_orders"]).collect()}
    assert kept[2].supplier_id is None and kept[2].status is None and kept[2].total_amount == Decimal("0.00")
    assert filled[2].supplier_id == 0 and filled[2].status == "Unknown"


def test_rows_are_not_shuffled_to_find_the_few_that_repeat(spark, monkeypatch, capsys):
    rows = [(1, 0, "a"), (1, 1, "b"), (2, 2, "c"), (None, 4, "e"), (None, 3, "d")]
    df = spark.createDataFrame(rows, "k long, at long, note string").repartition(3)
    first = [(1, 0, "a"), (2, 2, "c"), (None, 3, "d")]
    monkeypatch.setattr(cleaning, "BROADCAST_KEYS", 0)
    assert sorted(map(tuple, drop_key_duplicates(df, ["k"], ["at"]).collect()), key=lambda r: r[1]) == first
    monkeypatch.undo()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = drop_key_duplicates(df, ["k"], ["at"])
        kept.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == first


def test_cleaning_report_groups_only_rows_with_a_repeated_key(spark, capsys):
    rows = [(None, "x"), (None, "x"), (None, "y"), (1, None), (2, "z"), (2, "z")]
    df = spark.createDataFrame(rows, "reading_id long, note string")
    report = cleaning_report("t", df)
    report.explain()
    assert "LeftSemi" in capsys.readouterr().out
    assert {(r.column_name, r.issue): r.rows for r in report.collect()} == {
        ("reading_id", "null_filled"): 3,
        ("note", "null_filled"): 1,
        ("*", "exact_duplicate"): 2,
        ("reading_id", "key_duplicate"): 1,
    }
    assert cleaning_report("t", df.limit(0)).collect() == []
