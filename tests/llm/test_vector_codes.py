"""Vector codes against plain distances in unbounded integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.llm import vector_codes

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def table(spark, rows):
    return spark.createDataFrame([(*row, "clash", 0) for row in rows], SCHEMA)


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for vector in cut.values():
                members.setdefault(nearest(vector[p], book)[1], []).append(vector[p])
            books[p] = [
                [sum(c) // len(c) for c in zip(*members[k], strict=True)] if k in members else entry
                for k, entry in enumerate(book)
            ]
    codes = {}
    for i, vector in cut.items():
        found = [nearest(part, book) for part, book in zip(vector, books, strict=True)]
        codes[i] = bytes(k for _, k in found), sum(d for d, _ in found)
    return codes, books


def test_codes_match_plain_arithmetic(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK_ROWS", 50)
    rng = np.random.default_rng(1)
    x = rng.normal(0, 0.3, (400, 28)).astype(np.float32).round(2)
    x[50:90] = x[10:50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(-1, None), (-2, [NAN] * 28), (-3, [0.0] * 27 + [INF]), (-4, [None] + [0.0] * 27)]
    vectors = table(spark, [(*row, 1) for row in rows + odd])
    codes, books = vector_codes.compress(vectors, entries=40, rounds=3)
    expected, plain = plain_codes(rows, 4, 40, 3)
    assert books.tolist() == plain
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == expected
    near = {r.vec_id: r.embedding for r in vector_codes.restored(codes, books).collect()}
    away = sum(((np.array(near[i]) - x[i]) ** 2).sum() for i in near)
    assert away < 0.7 * (x**2).sum()


def test_transform_keeps_distances():
    rng = np.random.default_rng(2)
    x = rng.integers(-(2**20), 2**20, (30, 12))
    moved = vector_codes.walsh_hadamard(vector_codes.padded(x))
    assert ((moved[:, None] - moved) ** 2).sum(2).tolist() == (16 * ((x[:, None] - x) ** 2).sum(2)).tolist()
    signs = vector_codes.walsh_hadamard(np.eye(16, dtype=np.int64)).T
    assert [(row[1:] != row[:-1]).sum() for row in signs] == list(range(16))


def test_odd_ids_sizes_and_tables(spark):
    rows = [(None, [1.0, 2.0], 1), (2**60 + 1, [1.0, 2.0], None), (7, [5.0], None), (7, [5.0], 2), (8, [], 2)]
    codes, books = vector_codes.compress(table(spark, rows))
    assert books.shape == (4, 5, 1)
    found = sorted(codes.collect(), key=lambda r: (r.vec_id is None, r.vec_id or 0, r.label or 0))
    assert [(r.vec_id, r.label, r.error) for r in found] == [
        (7, None, 0), (7, 2, 0), (8, 2, 0), (2**60 + 1, None, 0), (None, 1, 0)
    ]
    assert found[0].code == found[1].code != found[2].code
    assert vector_codes.compress(table(spark, rows).limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="too large"):
        vector_codes.compress(table(spark, [(1, [1e9] * 4, 0)]))


def test_label_totals(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, [rng.random() for _ in range(8)], i % 3 or None) for i in range(600)]
    table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.run_vector_codes(spark, str(tmp_path)).cache()
    assert found.count() == 600
    assert found.select("codebooks_sha256").distinct().count() == 1
    totals = found.join(table(spark, rows).select("vec_id", "label"), "vec_id").groupBy("label")
    for r in totals.agg(F.sum("error").alias("sum"), F.collect_set("label_error").alias("given")).collect():
        assert r.given == [r.sum]
