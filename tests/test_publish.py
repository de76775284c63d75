"""Publishing: first load, skip when populated, reload, restart after a stop, audit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millwright.plans.stewardship import run_publish_plant_tables
from millwright.sources import storage
from millwright.sources.publish import publish_tables, read_serving_table
from millwright.sources.tables import LOAD_ORDER, PlantTables


def _counts(df):
    return {r.table_name: (r.rows_inserted, r.rows_after) for r in df.collect()}


def test_first_run_skip_and_reload(spark, small_dir, tmp_path):
    t = PlantTables(spark, small_dir)
    tables = {name: t.table(name) for name in LOAD_ORDER}
    sizes = {name: df.count() for name, df in tables.items()}
    target = str(tmp_path / "serving")

    first = _counts(publish_tables(spark, tables, target))
    assert {k: v for k, v in first.items() if k != "TOTAL"} == {n: (c, c) for n, c in sizes.items()}
    assert first["TOTAL"] == (sum(sizes.values()), sum(sizes.values()))

    second = _counts(publish_tables(spark, tables, target))
    assert {k: v[0] for k, v in second.items()} == {k: 0 for k in second}
    assert {k: v[1] for k, v in second.items()} == {k: v[1] for k, v in first.items()}

    again = _counts(publish_tables(spark, tables, target, reload=True))
    assert again == first
    assert read_serving_table(spark, target, "machines").count() == sizes["machines"]
    runs = storage.list_names(spark, f"{target}/_audit", "run-")
    assert len(runs) == 3
    loads = spark.read.parquet(f"{target}/_audit/{runs[0]}/loads")
    assert loads.count() == len(LOAD_ORDER)
    violations = spark.read.parquet(f"{target}/_audit/{runs[0]}/violations")
    assert violations.filter("rule LIKE 'not_null:%'").count() > 0


def test_restart_after_a_stop_matches_an_uninterrupted_run(spark, small_dir, tmp_path):
    t = PlantTables(spark, small_dir)
    tables = {name: t.table(name) for name in LOAD_ORDER}
    stopped = str(tmp_path / "stopped")
    # a run that stopped after the masters were committed
    publish_tables(spark, {n: tables[n] for n in LOAD_ORDER[:4]}, stopped)
    restarted = _counts(publish_tables(spark, tables, stopped))
    clean = _counts(publish_tables(spark, tables, str(tmp_path / "clean")))
    assert {k: v[1] for k, v in restarted.items()} == {k: v[1] for k, v in clean.items()}
    for name in LOAD_ORDER:
        assert read_serving_table(spark, stopped, name).count() == read_serving_table(spark, str(tmp_path / "clean"), name).count()


def test_conforms_to_declared_columns(spark, small_dir, tmp_path):
    lines = PlantTables(spark, small_dir).purchase_order_lines.withColumn("extra", F.col("item_id"))
    publish_tables(spark, {"purchase_order_lines": lines}, str(tmp_path / "t"))
    out = read_serving_table(spark, str(tmp_path / "t"), "purchase_order_lines")
    assert out.columns[-1] == "line_total" and "extra" not in out.columns


def test_load_audit_lists_every_run(spark, small_dir, tmp_path):
    from millwright.sources.publish import load_audit

    machines = PlantTables(spark, small_dir).machines
    target = str(tmp_path / "t")
    publish_tables(spark, {"machines": machines}, target, validate_rows=False)
    publish_tables(spark, {"machines": machines}, target, validate_rows=False)
    rows = [(r.table_name, r.rows_inserted) for r in load_audit(spark, target).collect()]
    assert rows == [("machines", 240), ("machines", 0)]


@pytest.mark.parametrize("after_commit", [False, True])
def test_stop_around_the_commit(spark, small_dir, tmp_path, monkeypatch, after_commit):
    machines = {"machines": PlantTables(spark, small_dir).machines}
    target = str(tmp_path / "t")
    create = storage.create_marker

    def stop(*args):
        if after_commit:
            create(*args)
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(storage, "create_marker", stop)
        publish_tables(spark, machines, target, validate_rows=False)
    restarted = _counts(publish_tables(spark, machines, target, validate_rows=False))
    assert restarted["machines"] == (0 if after_commit else 240, 240)
    assert read_serving_table(spark, target, "machines").count() == 240


def test_registered_job_takes_target_and_reload(spark, small_dir, tmp_path):
    target = str(tmp_path / "t")
    first = _counts(run_publish_plant_tables(spark, small_dir, target))
    assert _counts(run_publish_plant_tables(spark, small_dir, target))["TOTAL"] == (0, first["TOTAL"][1])
    assert _counts(run_publish_plant_tables(spark, small_dir, target, reload=True)) == first


def test_repeated_keys_are_recorded_when_many_tasks_count_them(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("millwright.operators.quality.KEYS_PER_TASK", 5)
    machines = PlantTables(spark, small_dir).machines
    target = str(tmp_path / "t")
    publish_tables(spark, {"machines": machines.unionAll(machines)}, target)
    (run,) = storage.list_names(spark, f"{target}/_audit", "run-")
    found = {r.rule: r.violations for r in spark.read.parquet(f"{target}/_audit/{run}/violations").collect()}
    assert found["unique:machine_id"] == machines.select("machine_id").distinct().count()
