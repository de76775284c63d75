"""Neighbour search and near-duplicate vectors against brute force in numpy."""

from __future__ import annotations

import numpy as np

from millwright.llm import neighbours, similar_vectors

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, n_links int, score string"
ODD = [
    (-1, None, 1),
    (-2, [0.0] * 24, 1),
    (-3, [NAN] * 24, 1),
    (-4, [1.0] * 23 + [INF], 1),
    (-5, [1.0] * 23 + [None], 1),
    (-6, [], 1),
    (-7, [1.0] * 3, 1),
    (-8, [1.0] * 24, None),
    (-9, [1.0] * 24, None),
]


def table(spark, rows):
    return spark.createDataFrame([(*row, 0, "clash") for row in rows], SCHEMA)


def made_up(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((n, 24)).astype(np.float32)


def test_recall_and_exact_distances(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1_000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 30)
    x = made_up(4_000, 1)
    vectors = table(spark, [(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD)
    rows = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    assert len(found) == 80
    hits = 0
    for q, near in found.items():
        away = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        away[q] = INF
        assert [r.rank for r in near] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in near] == sorted((away[r.vec_id], r.vec_id) for r in near)
        hits += len({r.vec_id for r in near} & set(np.argsort(away)[:10].tolist()))
    assert hits / 800 > 0.92


def test_recall_on_a_small_index(spark):
    """Few vectors leave few candidates to each tree."""
    x = np.random.default_rng(9).standard_normal((2_000, 64)).astype(np.float32)
    vectors = table(spark, [(2**60 + i, v.tolist(), 0) for i, v in enumerate(x)] + [(None, x[0].tolist(), 0)])
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0 or vec_id is null")).collect()
    hits = 0
    for q in {r.query_id for r in found}:
        away = ((x.astype(float) - x[q - 2**60]) ** 2).sum(1)
        near = set((np.argsort(away)[1:11] + 2**60).tolist())
        hits += len(near & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 1_000
    assert hits > 920


def test_few_candidates_ties_and_empty_tables(spark):
    same = [(i, [1.0, 2.0], 0) for i in (5, 3, 4)]
    rows = neighbours.nearest(table(spark, [*same, *ODD]), table(spark, [*same[:1], *ODD[:6]])).collect()
    assert [tuple(r) for r in rows] == [(5, 1, 3, 0.0), (5, 2, 4, 0.0)]
    none = table(spark, same).limit(0)
    assert neighbours.nearest(none, none).count() == 0
    assert neighbours.nearest(table(spark, same), none).count() == 0
    assert similar_vectors.linked_vectors(none).count() == 0


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "CHUNK_ROWS", 40)
    monkeypatch.setattr(similar_vectors, "TASK_ROWS", 900)
    rng = np.random.default_rng(3)
    base = made_up(60, 2)
    spread = [base[0] + rng.normal(0, s, (150, 24)) for s in (0.05, 0.12)]
    x = np.concatenate([base, *spread, base[:20], base[:20] * 2, base[:30] + rng.normal(0, 0.1, (30, 24))])
    x, labels = x.astype(np.float32), rng.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(x, labels, strict=True))]
    found = {r.vec_id: r for r in similar_vectors.linked_vectors(table(spark, rows + ODD)).collect()}
    unit = x / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    while not np.array_equal(group, new := np.minimum(group, np.where(near, group, len(x)).min(1))):
        group = new
    assert len(found) == len(rows) + len(ODD)
    links = np.array([found[i].n_links for i in range(len(x))])
    assert near.sum() > 5_000
    assert (links <= near.sum(1)).all()
    assert links.sum() > 0.999 * near.sum()
    assert [found[i].component_id for i in range(len(x))] == group.tolist()
    for i, *_ in ODD:
        assert tuple(found[i]) == (i, 0, i, True)


def test_vectors_without_an_id_link_with_nothing(spark):
    same = [1.0, 2.0]
    rows = [(None, same, 1), (None, same, 1), (2**60 + 1, same, 1), (2**60 + 3, same, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = similar_vectors.linked_vectors(vectors).collect()
    alone, first = (None, 0, None, True), 2**60 + 1
    expected = [alone, alone, (first, 1, first, True), (first + 2, 1, first, False)]
    assert sorted(map(tuple, found), key=lambda row: row[0] or 0) == expected
