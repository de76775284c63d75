"""The forest's trees: where rows end up, which splits they take, and what is saved."""

from __future__ import annotations

import numpy as np
import pytest

from millwright.operators import forest
from millwright.operators.forest import BINS, Forest, fit_forest


@pytest.mark.parametrize("width,levels", [(5, 0), (5, 3), (5, 8), (4, 6), (1, 7)])
def test_rows_reach_the_place_that_the_splits_lead_to(width, levels):
    random = np.random.default_rng(levels)
    features = random.integers(0, width, (1 << levels) - 1)
    splits = random.integers(0, BINS, (1 << levels) - 1)
    edges = np.tile(np.arange(1, BINS), (width, 1))
    bins = random.integers(0, BINS, (width, 500))
    codes = forest.packed(edges, list(bins + 0.5))
    found = forest.place_finder(features, splits, width)(codes, forest.paired_bins(codes, width))
    for row, place in enumerate(found):
        node = 0
        for _ in range(levels):
            node = 2 * node + 1 + (bins[features[node], row] > splits[node])
        assert place == node - ((1 << levels) - 1)


def test_a_node_takes_the_split_that_separates_the_classes():
    counts = np.zeros((1, 2, BINS, 2))
    counts[0, 0, 3, 0], counts[0, 0, 9, 1], counts[0, 1, 5, 1] = 40, 10, 7
    features, splits, shares = forest.best_splits(counts, np.random.default_rng(1))
    assert features.tolist() == [0, 0] and splits.tolist() == [3, BINS - 1]
    assert shares.tolist() == [0, 1, 1, 0]


def test_samples_are_as_large_as_the_table():
    times = forest.times_drawn(np.random.default_rng(5), 200_001)
    assert abs(times.mean() - 1) < 0.02 and abs(times.var() - 1) < 0.02


def test_forest_learns_from_all_tasks_and_survives_saving(spark, tmp_path):
    rows = spark.range(140_000).selectExpr(
        "id",
        "cast(if(id % 10 = 0, null, id % 997) as decimal(8, 3)) as a",
        "cast(id % 89 as double) as b",
        "cast(null as double) as empty",
        "cast((id % 997 > 700 and id % 89 < 40 and id % 10 > 0) as int) as y",
    )
    fitted = fit_forest(rows, {"a": 498.0, "b": 44.0, "empty": 0.0}, "y", num_trees=9, max_depth=5, seed=3)
    fitted.save(spark, f"{tmp_path}/forest")
    loaded = Forest.load(spark, f"{tmp_path}/forest")
    for one, other in zip(vars(fitted).values(), vars(loaded).values()):
        assert np.array_equal(one, other)
    scored = rows.withColumn("p", loaded.prediction())
    assert scored.where("p is null").count() == 0
    assert scored.where("p = y").count() > 0.98 * 140_000
    again = fit_forest(rows, {"a": 498.0, "b": 44.0, "empty": 0.0}, "y", num_trees=9, max_depth=5, seed=3)
    assert np.array_equal(again.splits, fitted.splits)
    with pytest.raises(ValueError):
        fit_forest(rows.limit(0), {"a": 0.0}, "y", num_trees=1, max_depth=1, seed=3)
