"""Operator shift reports on hand-worked rows: ties, operators off the roster, repeated logs."""

from __future__ import annotations

from decimal import Decimal

from millwright.plans import production

LOGS = (
    "production_log_id long, operator_id long, units_produced decimal(14,3), units_scrapped decimal(14,3), "
    "downtime_minutes int"
)
ROSTER = [(1, " Ann ", "Day"), (2, "Bo", "Day"), (3, "Cy", "Day"), (4, "Di", "Night"), (5, "Ed", "Night")]


def _tables(spark):
    rows = [(10, 1, 5, 1, 3), (11, 1, 5, 0, None), (12, 2, 10, 0, 0), (13, 3, None, 2, 1), (14, 4, 7, 7, 9)]
    rows += [(14, 4, 7, 7, 9), (15, 99, 4, 0, 2)]
    logs = [(i, o, u if u is None else Decimal(u), Decimal(s), d) for i, o, u, s, d in rows]
    roster = spark.createDataFrame(ROSTER, "operator_id long, full_name string, shift string")
    return spark.createDataFrame(logs, LOGS), roster


def test_operator_rank_by_shift(spark):
    ranked = production.operator_rank_by_shift(*_tables(spark)).collect()
    assert [(r.operator_id, r.full_name, r.shift, r.productivity_rank_in_shift) for r in ranked] == [
        (99, None, None, 1),
        (1, "Ann", "Day", 1),
        (2, "Bo", "Day", 1),
        (3, "Cy", "Day", 3),
        (4, "Di", "Night", 1),
    ]
    assert ranked[4].total_units_produced == 14


def test_shift_performance(spark):
    rows = {r.shift: tuple(r)[1:] for r in production.shift_performance(*_tables(spark)).collect()}
    assert rows == {
        "Day": (4, 20, 3, 4, Decimal("13.04")),
        "Night": (1, 14, 14, 18, Decimal("50.00")),
        None: (1, 4, 0, 2, Decimal("0.00")),
    }


def test_whole_tables(spark, odd_dir):
    ranked = production.run_operator_rank_by_shift(spark, odd_dir)
    assert ranked.count() == spark.read.parquet(f"{odd_dir}/production_logs.parquet").select("operator_id").distinct().count()
    assert production.run_shift_performance(spark, odd_dir).count() >= 3
