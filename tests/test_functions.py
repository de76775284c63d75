"""Expression helpers: percentages, truncated means, calendar counts, rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from millwright.functions import (
    day_boundaries,
    elapsed_days_floor,
    half_even,
    hour_boundaries,
    iavg,
    mean_half_up,
    minute_boundaries,
    month_start,
    pct,
    round_half_up,
)


def test_pct_rounds_half_up_and_is_null_on_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (-1, 8), (1, 200)], "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), None, Decimal("-12.50"), Decimal("0.50")]


def test_pct_of_decimals_is_exact_at_ties(spark):
    # 4.996% scrap shows as 5.00; 0.125 of 1 shows as 12.50
    df = spark.createDataFrame(
        [(Decimal("4.996"), Decimal("100.000")), (Decimal("0.125"), Decimal("1.000"))],
        "a decimal(14,3), b decimal(14,3)",
    )
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [Decimal("5.00"), Decimal("12.50")]


def test_iavg_truncates_toward_zero(spark):
    df = spark.createDataFrame([(3, 2), (-3, 2), (1, 0)], "s long, n long")
    assert [r[0] for r in df.select(iavg("s", "n")).collect()] == [1, -1, None]


def test_mean_half_up(spark):
    df = spark.createDataFrame([(Decimal("2.005"), 1), (Decimal("1.000"), 3)], "s decimal(18,3), n long")
    assert [r[0] for r in df.select(mean_half_up("s", "n", 2)).collect()] == [Decimal("2.01"), Decimal("0.33")]


def test_boundaries_count_crossings(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1))], "s timestamp_ntz, e timestamp_ntz"
    )
    row = df.select(
        day_boundaries("s", "e"), hour_boundaries("s", "e"), minute_boundaries("s", "e"), elapsed_days_floor("s", "e")
    ).first()
    assert tuple(row) == (1, 1, 2, 0)


def test_elapsed_days_floor_matches_snapshot_rule(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 9, 23, 7, 33, 55), dt.datetime(2026, 1, 1)), (dt.datetime(2026, 1, 2, 12), dt.datetime(2026, 1, 1))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    assert [r[0] for r in df.select(elapsed_days_floor("s", "e")).collect()] == [99, -2]
    assert [r[0] for r in df.select(day_boundaries("s", "e")).collect()] == [100, -1]


def test_two_rounding_regimes(spark):
    df = spark.createDataFrame([(1.015, Decimal("1.015"))], "f double, d decimal(10,3)")
    row = df.select(half_even("f", 2), round_half_up("d", 2)).first()
    assert row[0] == 1.01 and row[1] == Decimal("1.02")


def test_month_start(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 0),)], "t timestamp_ntz")
    assert df.select(month_start("t")).first()[0] == dt.date(2024, 3, 1)
    assert df.select(month_start(F.to_date("t"))).first()[0] == dt.date(2024, 3, 1)
