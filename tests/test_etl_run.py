"""The whole batch ETL gives the same curated tables and KPIs from Parquet and from CSV feeds."""

from __future__ import annotations

from millwright.plans.etl import run_etl
from millwright.sources.csv import write_processed_csv
from millwright.sources.tables import LOAD_ORDER, PlantTables


def test_csv_and_parquet_sources_agree(spark, small_dir, tmp_path):
    t = PlantTables(spark, small_dir)
    feeds = tmp_path / "feeds"
    for name in LOAD_ORDER:
        write_processed_csv(t.table(name).coalesce(1), str(feeds / f"{name}.csv"))
    from_parquet = {r.table_name: r for r in run_etl(spark, small_dir, str(tmp_path / "a")).collect()}
    from_csv = {r.table_name: r for r in run_etl(spark, str(feeds), str(tmp_path / "b"), "csv").collect()}
    assert {k: v.curated_rows for k, v in from_parquet.items()} == {k: v.curated_rows for k, v in from_csv.items()}
    for name in ["machines", "production_orders", "shipments"]:
        a = spark.read.parquet(from_parquet[name].path)
        b = spark.read.parquet(from_csv[name].path)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    kpi_a = {r.kpi_name: r.kpi_value for r in spark.read.parquet(from_parquet["kpi_summary"].path).collect()}
    kpi_b = {r.kpi_name: r.kpi_value for r in spark.read.parquet(from_csv["kpi_summary"].path).collect()}
    assert kpi_a == kpi_b and len(kpi_a) == 18
    report = spark.read.parquet(str(tmp_path / "b" / "reports" / "cleaning"))
    assert report.filter("issue = 'exact_duplicate'").count() > 0
    assert report.filter("issue LIKE 'failed_%'").count() == 0
