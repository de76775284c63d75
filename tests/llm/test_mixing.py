"""Balanced sampling: exact targets, totals near them, and reruns that agree."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from millwright.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, copies int"


def plain_targets(sizes: dict[str | None, int], most: int) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        open_ = [s for s in order if target[s] < most * sizes[s] - 1e-9]
        share = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += share * weight[s]
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in order)
        target = {s: min(target[s], most * sizes[s]) for s in order}
    return target


@pytest.mark.parametrize("block", [60, 20_000])
def test_totals_near_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", block)
    rng = random.Random(5)
    counts = {"big": 3_000, "é": 300, "z": 400, "a": 12, None: 200, "": 100, "empty": 5}
    rows, i = [], 0
    for source, n in counts.items():
        for _ in range(n):
            size = 0 if source == "empty" else rng.randint(1, 60)
            rows.append((i := i + 1, source, " \tw" * size if size else None, "clash", 9))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(docs).collect()
    source = {r[0]: r[1] for r in rows}
    sizes, taken, copies = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        own = source[r.doc_id]
        sizes[own] += r.size
        taken[own] += r.taken
        copies[own] += r.copies
        assert 0 <= r.copies <= 3 and r.taken == r.size * r.copies
    targets = plain_targets(sizes, 3)
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
    for own, target in targets.items():
        assert abs(taken[own] - target) <= 130
        if target:
            assert abs(copies[own] - counts[own] * target / sizes[own]) <= 2
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))
    mix = mixing.take_mix(docs)
    assert mix.columns == docs.columns
    assert mix.count() == sum(copies.values())


def test_chances_are_kept_on_average():
    totals = [0.0] * 6
    for seed in range(6_000):
        rounded = mixing.round_chances([5, 5, 5, 9, 2, 7], [0.3, 0.5, 0.2, 0.9, 0.4, 0.7], random.Random(seed), True)
        assert set(rounded) <= {0.0, 1.0}
        totals = [t + r for t, r in zip(totals, rounded, strict=True)]
    assert [t / 6_000 for t in totals] == pytest.approx([0.3, 0.5, 0.2, 0.9, 0.4, 0.7], abs=0.03)


def test_one_very_long_document_does_not_spoil_the_total():
    rng = random.Random(8)
    for seed in range(40):
        sizes = [20_000, 9_000, *(rng.randint(1, 500) for _ in range(800))]
        rng.shuffle(sizes)
        rounded = mixing.round_chances(sizes, [0.456] * len(sizes), random.Random(seed), True)
        taken = sum(n for n, chance in zip(sizes, rounded, strict=True) if chance)
        assert taken == pytest.approx(0.456 * sum(sizes), rel=0.01)
        assert sum(rounded) == pytest.approx(0.456 * len(sizes), abs=2)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x y", "", 0)] * 3, SCHEMA)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.take_mix(docs.limit(0)).count() == 0
    assert [r.taken for r in mixing.mix_sources(docs).collect()] == [2, 2, 2]
    assert mixing.take_mix(docs).count() == 3
