"""Breakdown reports on hand-worked rows, and drifts against a plain loop."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from millwright.plans import reliability

TS = dt.datetime
MAINTENANCE = "maintenance_log_id long, machine_id long, maintenance_type string, start_time timestamp_ntz, status string"
READINGS = "reading_id long, machine_id long, reading_ts timestamp_ntz, vibration decimal(8,3), is_anomaly int"
DAY, SECOND = dt.timedelta(days=1), dt.timedelta(seconds=1)


@pytest.fixture
def many_slices(spark):
    """Keep small tables in several slices, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_warning_signs_count_from_seven_days_before_up_to_the_repair(spark, many_slices):
    start = TS(2024, 5, 20, 12)
    repairs = [
        (1, 1, "Corrective", start, "Cancelled"),
        (1, 1, "Corrective", start, "Cancelled"),
        (2, 1, "Emergency", start + 30 * DAY, None),
        (3, 2, "Emergency", start, "Completed"),
        (4, 1, "Preventive", start, "Completed"),
        (5, 1, "corrective", start, "Completed"),
        (6, 1, "Corrective", start - 8 * DAY, "Completed"),
    ]
    readings = [
        (1, 1, start - 7 * DAY - SECOND, None, 1),
        (2, 1, start - 7 * DAY, None, 1),
        (3, 1, start - DAY, None, None),
        (4, 1, start - SECOND, None, 0),
        (4, 1, start - SECOND, None, 0),
        (5, 1, start, None, 1),
        (6, 1, start - 2 * DAY, None, 1),
        (7, 3, start - DAY, None, 1),
    ]
    found = reliability.breakdown_warning_signs(
        spark.createDataFrame(repairs, MAINTENANCE), spark.createDataFrame(readings, READINGS)
    )
    usual = Decimal("57.14")
    rows = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert rows == {
        1: (1, start, 5, 2, Decimal("40.00"), usual, start - 2 * DAY),
        2: (1, start + 30 * DAY, 0, 0, None, usual, start),
        3: (2, start, 0, 0, None, None, None),
        6: (1, start - 8 * DAY, 0, 0, None, usual, None),
    }


def test_survival_counts_runs_that_go_on(spark, many_slices):
    machines = spark.createDataFrame(
        [(1, "Lathe"), (2, "Lathe"), (3, "Mill"), (4, "Press")], "machine_id long, machine_type string"
    )
    day = TS(2025, 12, 1)
    starts = [
        (1, 1, day),
        (2, 1, day + 10 * DAY),  # a run of 10 days
        (3, 1, day + 15 * DAY - SECOND),  # not quite 5 days; then 16 days that go on
        (4, 2, day + 3 * DAY),
        (5, 2, day + 13 * DAY),  # 10 days; then 18 days that go on
        (6, 3, day),
        (7, 3, day),  # 0 days; then 31 days that go on
        (8, 4, day),  # never ends
        (9, 4, TS(2026, 1, 1)),  # on the snapshot: not yet known
        (10, 99, day),
        (11, 99, day + DAY),
    ]
    repairs = [(i, m, "Emergency", at, "Completed") for i, m, at in starts]
    found = reliability.machine_survival(spark.createDataFrame(repairs + repairs[:3], MAINTENANCE), machines)
    rows = {(r.machine_type, r.days_run): tuple(r)[2:] for r in found.collect()}
    assert rows == {
        ("Lathe", 4): (5, 1, pytest.approx(0.8)),
        ("Lathe", 10): (4, 2, pytest.approx(0.4)),
        ("Mill", 0): (2, 1, pytest.approx(0.5)),
    }


def charted(values: list[tuple], mean: int, spread: int) -> list[tuple]:
    """Drifts of one machine by going through its readings one by one, in thousandths."""
    found = []
    for direction, sign in (("up", 1), ("down", -1)):
        level, drift = 0, []
        for at, _, value in [*sorted(values), (None, None, None)]:
            level = 0 if at is None else max(0, level + 2 * sign * (value - mean) - spread)
            if level:
                drift.append((at, level))
                continue
            over = [at for at, level in drift if level > 10 * spread]
            if over:
                largest = Decimal(max(level for _, level in drift)) / 2000
                found.append((direction, drift[0][0], over[0], drift[-1][0], len(drift), largest))
            drift = []
    return sorted(found)


def test_drifts_match_a_loop_over_all_readings(spark, many_slices):
    rng = random.Random(4)
    rows, expected = [], {}
    for machine, n in ((1, 3_000), (2, 400), (3, 7)):
        level, values = 5_000, []
        for i in range(n):
            level = rng.choice((4_800, 5_000, 5_250)) if rng.random() < 0.01 else level
            at = TS(2024, 1, 1) + dt.timedelta(minutes=i // 2)
            values.append((at, i, level + 400 * (2 * i > n) + rng.randint(-300, 300)))
        total = sum(v for *_, v in values)
        mean = (2 * total + n) // (2 * n)
        variance = (n * sum(v * v for *_, v in values) - total**2) / (n * (n - 1))
        expected[machine] = charted(values, mean, int(variance**0.5 + 0.5))
        rows += [(i, machine, at, Decimal(v) / 1000, 0) for at, i, v in values]
    rows += [(1, 4, TS(2024, 1, 1), Decimal(1), 0)] * 5 + [(1, 5, TS(2024, 1, 1), Decimal(1), 0), (2, 1, TS(2024, 1, 1), None, 1)]
    rng.shuffle(rows)
    found: dict[int, list] = {1: [], 2: [], 3: []}
    for r in reliability.sensor_shift_points(spark.createDataFrame(rows, READINGS)).collect():
        found[r.machine_id].append(tuple(r)[1:])
    assert {machine: sorted(drifts) for machine, drifts in found.items()} == expected
    assert max(d[4] for d in expected[1]) > 500  # longer than a slice


def test_repeated_readings_keep_one_order_in_all_sums(spark, many_slices):
    rng = random.Random(9)
    rows, expected, found = [], {}, {}
    for machine in range(60):
        values = [(TS(2024, 1, 1) + i * DAY, i, v) for i in range(100) for v in [rng.randint(4_000, 6_000) + 900 * (i % 40 > 25)] * 3]
        n, total = len(values), sum(v for *_, v in values)
        variance = (n * sum(v * v for *_, v in values) - total**2) / (n * (n - 1))
        expected[machine] = charted(values, (2 * total + n) // (2 * n), int(variance**0.5 + 0.5))
        rows += [(i, machine, at, Decimal(v) / 1000, 0) for at, i, v in values]
        found[machine] = []
    for r in reliability.sensor_shift_points(spark.createDataFrame(rows, READINGS)).collect():
        found[r.machine_id].append(tuple(r)[1:])
    assert {machine: sorted(drifts) for machine, drifts in found.items()} == expected
