"""Length buckets: least padding, and batches within the token budget."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from millwright.llm import packing

SCHEMA = "doc_id long, text string, batch string, length int"


def padded(lengths, counts, bounds):
    return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts, strict=True))


def test_boundaries_are_optimal():
    rng = random.Random(1)
    for buckets in (1, 2, 3, 5, 12):
        lengths = np.array(sorted(rng.sample(range(0, 300), 9)))
        counts = np.array([rng.randint(1, 40) for _ in lengths])
        bounds = packing.best_boundaries(lengths, counts, buckets)
        choices = combinations(lengths[:-1].tolist(), min(buckets, 9) - 1)
        least = min(padded(lengths, counts, [*c, int(lengths[-1])]) for c in choices)
        assert len(bounds) <= buckets
        assert padded(lengths, counts, bounds) == least


def test_batches_are_full_and_within_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "STREAM_DOCUMENTS", 150)
    rng = random.Random(2)
    sizes = {i: int(rng.paretovariate(1)) * 3 for i in range(2_000)} | {5000: 0, 5001: 90_000}
    rows = [(i, " w" * n, "clash", 1) for i, n in sizes.items()] + [(5002, None, None, None)]
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes[5002] = 0
    assert {r.doc_id: r.length for r in packed} == sizes
    batches = defaultdict(list)
    for r in packed:
        assert r.length <= r.padded_length
        batches[r.padded_length, r.batch].append(r.place)
    assert len({length for length, _ in batches}) <= packing.BUCKETS
    last = {length: max(b for n, b in batches if n == length) for length, _ in batches}
    for (length, batch), places in batches.items():
        assert sorted(places) == list(range(len(places)))
        fit = max(1, packing.BATCH_TOKENS // max(1, length))
        assert len(places) == fit or (batch == last[length] and len(places) < fit)
    assert sum(r.padded_length for r in packed) < 1.1 * sum(sizes.values())


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "", 0)] * 3, SCHEMA)
    assert packing.pack_documents(docs.limit(0)).count() == 0
    assert sorted(r.place for r in packing.pack_documents(docs).collect()) == [0, 1, 2]
