"""Run reference SQL on DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

PLANT_TABLES = (
    "customers",
    "suppliers",
    "machines",
    "operators",
    "inventory_items",
    "purchase_orders",
    "purchase_order_lines",
    "production_orders",
    "sensor_readings",
    "production_logs",
    "quality_inspections",
    "maintenance_logs",
    "shipments",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in PLANT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_rows: list[tuple], oracle_rows: list[tuple], rel_tol: float = 1e-9) -> list[str]:
    """Differences between two multisets of rows (floats within tolerance)."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in oracle_rows], key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y):
            problems.append(f"width {x} vs {y}")
            continue
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-6):
                    problems.append(f"{x} != {y}")
                    break
            elif u != v:
                problems.append(f"{x} != {y}")
                break
        if len(problems) > 5:
            break
    return problems
