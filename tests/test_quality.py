"""Contract checks, defaults, surrogate keys and reference-aware deletes on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from millwright.operators.quality import (
    apply_defaults,
    assign_surrogate_keys,
    audit_summary,
    audit_tables,
    check_foreign_keys,
    check_table,
    check_unique,
    delete_with_references,
)
from millwright.sources.tables import CONTRACTS

NOW = dt.datetime(2025, 1, 1)
MACHINES = "machine_id long, machine_code string, machine_name string, machine_type string, status string, created_at timestamp_ntz"


def _machines(spark, rows):
    return spark.createDataFrame(rows, MACHINES)


def test_row_rules_keys_and_references(spark):
    machines = _machines(
        spark,
        [
            (1, "M1", "a", "CNC", "Operational", NOW),
            (1, "M1", "b", "CNC", "operational", NOW),
            (2, None, "c", "CNC", None, NOW),
            (3, "M3" * 20, "d", "CNC", "Idle", NOW),
        ],
    )
    readings = spark.createDataFrame(
        [(10, 1, NOW, 0), (11, 9, NOW, 2), (12, None, NOW, 1)],
        "reading_id long, machine_id long, reading_ts timestamp_ntz, is_anomaly int",
    )
    found = {(r.table_name, r.rule, r.row_key) for r in audit_tables({"machines": machines, "sensor_readings": readings}).collect()}
    assert ("machines", "unique:machine_id", "1") in found
    assert ("machines", "unique:machine_code", "M1") in found
    assert ("machines", "allowed:status", "1") in found  # wrong case
    assert ("machines", "not_null:machine_code", "2") in found
    assert ("machines", "not_null:status", "2") in found
    assert ("machines", "allowed:status", "2") not in found  # NULL passes the check
    assert ("machines", "max_length:machine_code", "3") in found
    assert ("sensor_readings", "reference:machine_id->machines", "11") in found
    assert ("sensor_readings", "rule:is_anomaly_flag", "11") in found
    assert ("sensor_readings", "reference:machine_id->machines", "12") not in found  # NULL reference is allowed


def test_null_keys_collide(spark):
    customers = spark.createDataFrame(
        [(1, "C1", "n", None, 1, NOW), (2, "C2", "m", None, 1, NOW)],
        "customer_id long, customer_code string, customer_name string, email string, is_active int, created_at timestamp_ntz",
    )
    found = {(r.rule, r.row_key, r.rows) for r in check_table(customers, CONTRACTS["customers"], {}).collect()}
    assert ("unique:email", "NULL", 2) in found


def test_defaults_fill_absent_columns_only(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, Decimal("2.000"), Decimal("1.50")), (2, 1, 2, None, Decimal("1.00"))],
        "purchase_order_line_id long, purchase_order_id long, item_id long, quantity_ordered decimal(14,3), unit_price decimal(14,2)",
    )
    out = {r.purchase_order_line_id: r for r in apply_defaults(lines, CONTRACTS["purchase_order_lines"]).collect()}
    assert out[1].quantity_received == Decimal("0.000") and out[1].line_total == Decimal("3.00000")
    assert out[2].quantity_ordered is None and out[2].line_total is None
    with pytest.raises(ValueError):
        apply_defaults(lines.drop("unit_price"), CONTRACTS["purchase_order_lines"])


def test_surrogate_keys_are_gapless_in_order(spark):
    rows = [(None, 5), (3, 1), (1, 2), (1, 2), (2, None)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(3)
    out = assign_surrogate_keys(df, ["a", "b"]).orderBy("new_id").collect()
    assert [r.new_id for r in out] == [1, 2, 3, 4, 5]
    assert [(r.a, r.b) for r in out] == [(None, 5), (1, 2), (1, 2), (2, None), (3, 1)]


def test_delete_cascades_sets_null_and_blocks(spark):
    machines = _machines(spark, [(1, "M1", "a", "CNC", "Decommissioned", NOW), (2, "M2", "b", "CNC", "Decommissioned", NOW)])
    readings = spark.createDataFrame([(10, 1), (11, 2)], "reading_id long, machine_id long")
    maintenance = spark.createDataFrame([(20, 1), (21, 2)], "maintenance_log_id long, machine_id long")
    logs = spark.createDataFrame([(30, 2)], "production_log_id long, machine_id long")
    suppliers = spark.createDataFrame([(5,)], "supplier_id long")
    items = spark.createDataFrame([(7, 5), (8, None)], "item_id long, primary_supplier_id long")
    tables = {
        "machines": machines,
        "sensor_readings": readings,
        "maintenance_logs": maintenance,
        "production_logs": logs,
        "suppliers": suppliers,
        "inventory_items": items,
    }
    out, summary = delete_with_references(tables, "machines", machines.select("machine_id"))
    assert {r.machine_id for r in out["machines"].collect()} == {2}
    assert {r.reading_id for r in out["sensor_readings"].collect()} == {11}
    assert {r.maintenance_log_id for r in out["maintenance_logs"].collect()} == {21}
    got = {(r.table_name, r.action): r.rows for r in summary.collect()}
    assert got[("machines", "deleted")] == 1 and got[("machines", "blocked")] == 1
    out2, _ = delete_with_references(tables, "suppliers", suppliers)
    assert {(r.item_id, r.primary_supplier_id) for r in out2["inventory_items"].collect()} == {(7, None), (8, None)}
    assert out2["suppliers"].count() == 0


def test_audit_summary_counts_rules(spark):
    violations = spark.createDataFrame(
        [("t", "a", "1", 1), ("t", "a", "2", 1), ("t", "b", "x", 3)], "table_name string, rule string, row_key string, rows long"
    )
    got = [(r.rule, r.violating_rows, r.violations) for r in audit_summary(violations).collect()]
    assert got == [("b", 3, 1), ("a", 2, 2)]


def test_single_kind_checks(spark):
    from millwright.operators.quality import check_not_null, check_rules, check_type_bounds

    machines = _machines(spark, [(1, None, "a", "CNC", "Broken", NOW), (2, "M2" * 20, "b", "CNC", "Idle", NOW)])
    contract = CONTRACTS["machines"]
    assert {r.rule for r in check_not_null(machines, contract).collect()} == {"not_null:machine_code"}
    assert {r.rule for r in check_rules(machines, contract).collect()} == {"allowed:status"}
    assert {r.rule for r in check_type_bounds(machines, contract).collect()} == {"max_length:machine_code"}


def test_cascade_spares_rows_of_other_parents(spark):
    """Two machines share reading 10; only the deleted machine's rows go."""
    machines = _machines(spark, [(1, "M1", "a", "CNC", "Idle", NOW), (2, "M2", "b", "CNC", "Idle", NOW)])
    readings = spark.createDataFrame([(10, 1), (10, 2), (12, 1)], "reading_id long, machine_id long")
    out, summary = delete_with_references(
        {"machines": machines, "sensor_readings": readings}, "machines", machines.where("machine_id = 1")
    )
    assert [tuple(r) for r in out["sensor_readings"].collect()] == [(10, 2)]
    assert {(r.table_name, r.action): r.rows for r in summary.collect()} == {
        ("machines", "deleted"): 1,
        ("sensor_readings", "cascade_deleted"): 2,
        ("machines", "blocked"): 0,
    }


def test_cancelled_orders_job_writes_what_is_left(spark, medium_dir, tmp_path):
    from millwright.plans.stewardship import run_delete_with_references

    rows = {(r.table_name, r.action): r.rows for r in run_delete_with_references(spark, medium_dir, str(tmp_path)).collect()}
    orders = spark.read.parquet(f"{medium_dir}/production_orders.parquet")
    logs = spark.read.parquet(f"{medium_dir}/production_logs.parquet")
    shipped = spark.read.parquet(f"{medium_dir}/shipments.parquet").select("production_order_id")
    gone = orders.where("status = 'Cancelled'").join(shipped, "production_order_id", "left_anti")
    ids = gone.select("production_order_id").distinct()
    assert rows[("production_orders", "deleted")] == orders.join(ids, "production_order_id", "left_semi").count() > 0
    assert rows[("production_logs", "cascade_deleted")] == logs.join(ids, "production_order_id", "left_semi").count() > 0
    left = spark.read.parquet(f"{tmp_path}/production_logs")
    assert left.count() == logs.join(ids, "production_order_id", "left_anti").count()


def test_keys_are_counted_in_their_own_types(spark, capsys):
    rows = [(1, 5, 7), (1, 5, None), (2, 5, None), (None, 6, 8)]
    lines = spark.createDataFrame(rows, "purchase_order_line_id long, purchase_order_id long, item_id long")
    repeated = check_unique(lines, CONTRACTS["purchase_order_lines"])
    repeated.explain()
    assert "keys=[purchase_order_line_id" in capsys.readouterr().out
    assert {(r.rule, r.row_key, r.rows) for r in repeated.collect()} == {
        ("unique:purchase_order_line_id", "1", 2),
        ("unique:purchase_order_id,item_id", "5|NULL", 2),
    }


def test_larger_tables_count_their_keys_in_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr("millwright.operators.quality.KEYS_PER_TASK", 10)
    readings = spark.range(115).selectExpr("if(id < 3, null, id % 110) as reading_id")
    repeated = check_unique(readings, CONTRACTS["sensor_readings"])
    repeated.explain()
    assert ", 12), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {(r.row_key, r.rows) for r in repeated.collect()} == {("NULL", 3), ("3", 2), ("4", 2)}


def test_references_to_large_parents_are_looked_up_without_sorting(spark, monkeypatch, capsys):
    monkeypatch.setattr("millwright.operators.quality.KEYS_PER_TASK", 10)
    orders = spark.range(50).selectExpr("id AS production_order_id")
    logs = spark.range(60).selectExpr("id AS production_log_id", "nullif(id, 3) AS production_order_id")
    found = check_foreign_keys(logs, CONTRACTS["production_logs"], {"production_orders": orders.union(orders)})
    found.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(int(r.row_key) for r in found.collect()) == list(range(50, 60))
