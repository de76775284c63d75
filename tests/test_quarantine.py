"""Rows are accepted or quarantined for the first reason that applies."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from millwright.operators.quarantine import quarantine_tables
from millwright.plans.stewardship import run_quarantine_plant_feeds
from millwright.sources.tables import FEEDS, INPUT_FILE, INPUT_ROW, Col, Contract, Reference

PARENT = Contract("parent", (Col("id", "bigint", True), Col("size", "int", True)), ("id",), rules={"size": "size > 0"})
CHILD = Contract(
    "child",
    (Col("id", "bigint", True), Col("parent_id", "bigint")),
    ("id",),
    references=(Reference(("parent_id",), "parent", ("id",), "block"),),
)


def test_reasons_apply_in_order_and_spread_to_children(spark, tmp_path):
    order = f"{INPUT_FILE} string, {INPUT_ROW} long"
    parents = [(1, 5), (2, 0), (1, 0), (3, None), (None, 1)]
    children = [(1, 1), (2, 2), (3, 9), (4, None), (1, 9)]
    tables = {
        "parent": spark.createDataFrame([(*r, "a", i) for i, r in enumerate(parents)], f"id long, size int, {order}"),
        "child": spark.createDataFrame([(*r, "a", i) for i, r in enumerate(children)], f"id long, parent_id long, {order}"),
    }
    report = quarantine_tables(tables, {"parent": PARENT, "child": CHILD}, f"{tmp_path}/out")
    assert sorted(map(tuple, report.collect())) == [("child", 5, 1, 0, 2, 2), ("parent", 5, 1, 3, 0, 1)]
    kept = spark.read.parquet(f"{tmp_path}/out/child/verdict=accepted")
    assert sorted(map(tuple, kept.collect())) == [(1, 1), (4, None)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_accepted_tables_pass_again(spark, small_dir, odd_dir, tmp_path, folder):
    data_dir = small_dir if folder == "small" else odd_dir
    report = {r.table_name: r for r in run_quarantine_plant_feeds(spark, data_dir, f"{tmp_path}/first").collect()}
    assert set(report) == set(FEEDS)
    for name, row in report.items():
        keys = pd.read_parquet(f"{data_dir}/{name}.parquet").iloc[:, 0]
        assert (row.rows_read, row.repeated_rows) == (len(keys), (keys.duplicated() & keys.notna()).sum())
        assert row.rows_read == sum(row[2:])
    accepted = {
        name: spark.read.parquet(f"{tmp_path}/first/{name}/verdict=accepted").select(
            "*", F.col("_metadata.file_path").alias(INPUT_FILE), F.col("_metadata.row_index").alias(INPUT_ROW)
        )
        for name in FEEDS
    }
    for row in quarantine_tables(accepted, FEEDS, f"{tmp_path}/second").collect():
        assert row.rows_read == row.accepted_rows == report[row.table_name].accepted_rows
