"""A random forest for two classes that grows on all rows at once.

Every feature is cut into bins at its quantiles, so a row fits into one number.
The trees grow level by level. Tasks take their rows down the trees as they
are so far and count both classes by tree, node, feature and bin. The counts
are then added up by tree, where every node takes the split that separates the
classes best. A task holds only these counts and one block of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, factorial, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BIN_BITS = 6
BINS = 1 << BIN_BITS
#: Rows that a task takes down the trees together.
BLOCK = 1 << 16
#: The places at this level of a tree fit into the bits of one number.
WORD_LEVELS = 6
QUANTILE_ACCURACY = 10_000
#: Of 65,536 random numbers, how many stand for drawing a row at most 0, 1, 2... times.
DRAWS = (65_536 * np.cumsum([np.exp(-1) / factorial(k) for k in range(8)])).astype(np.uint16)


@dataclass(frozen=True)
class Forest:
    """Fitted trees. Nodes are numbered by level, the two below node i being 2i+1 and 2i+2.

    A row goes right if its bin of the node's feature is above the node's
    split. ``shares`` has the share of class 1 in the places below the last
    level. ``fills`` stand for missing values; ``edges`` part the bins.
    """

    names: tuple[str, ...]
    fills: np.ndarray
    edges: np.ndarray
    features: np.ndarray
    splits: np.ndarray
    shares: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and the bins as two tables under ``path``."""
        trees = zip(range(len(self.shares)), self.features.tolist(), self.splits.tolist(), self.shares.tolist())
        schema = "tree int, features array<int>, splits array<int>, shares array<double>"
        spark.createDataFrame(list(trees), schema).coalesce(1).write.parquet(f"{path}/trees")
        bins = zip(range(len(self.names)), self.names, self.fills.tolist(), self.edges.tolist())
        schema = "place int, name string, fill double, edges array<double>"
        spark.createDataFrame(list(bins), schema).coalesce(1).write.parquet(f"{path}/bins")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        trees = spark.read.parquet(f"{path}/trees").orderBy("tree").collect()
        bins = spark.read.parquet(f"{path}/bins").orderBy("place").collect()
        return cls(
            tuple(b["name"] for b in bins),
            *[np.array([b[c] for b in bins]) for c in ("fill", "edges")],
            *[np.array([t[c] for t in trees]) for c in ("features", "splits", "shares")],
        )

    def filled(self) -> list[Column]:
        """The features as doubles without missing values."""
        return [
            F.coalesce(F.col(name).cast("double"), F.lit(float(fill))).alias(name)
            for name, fill in zip(self.names, self.fills)
        ]

    def prediction(self) -> Column:
        """The class (0 or 1) that the trees give a row on average."""
        edges, shares = self.edges, self.shares
        features, splits = self.features, self.splits
        finders: list[Callable] = []

        @F.pandas_udf("int")
        def predict(values: pd.DataFrame) -> pd.Series:
            if not finders:
                finders.extend(place_finder(f, s, len(edges)) for f, s in zip(features, splits))
            codes = packed(edges, [values[c].to_numpy() for c in values])
            pairs = paired_bins(codes, len(edges))
            total = np.zeros(len(codes))
            for find, share in zip(finders, shares):
                total += share.take(find(codes, pairs))
            return pd.Series((total > len(shares) / 2).astype(np.int32))

        return predict(F.struct(*self.filled()))


def packed(edges: np.ndarray, values: list[np.ndarray]) -> np.ndarray:
    """Each row's bins in one number; its lowest bit is left free for the class."""
    codes = np.zeros(len(values[0]), np.int64)
    for place, (edge, value) in enumerate(zip(edges, values)):
        codes |= np.searchsorted(edge, value) << (1 + BIN_BITS * place)
    return codes


def paired_bins(codes: np.ndarray, width: int) -> list[np.ndarray]:
    """The bins of features 0 and 1 as one number, then those of 2 and 3, and so on."""
    return [(codes >> (1 + BIN_BITS * place)) & (BINS * BINS - 1 if place + 1 < width else BINS - 1) for place in range(0, width, 2)]


def place_finder(features: np.ndarray, splits: np.ndarray, width: int) -> Callable:
    """A function that tells which place below a tree's last level each row reaches.

    For the upper levels, every bin of a feature rules out some places. These
    are looked up for two features at a time, and one place is left at the end.
    """
    levels = (len(splits) + 1).bit_length() - 1
    upper = min(levels, WORD_LEVELS)
    everywhere = (1 << (1 << upper)) - 1
    open_places = np.full((width + width % 2, BINS), everywhere, np.uint64)
    for level in range(upper):
        half = 1 << (upper - level - 1)
        for place in range(1 << level):
            node = (1 << level) - 1 + place
            left = ((1 << half) - 1) << (2 * half * place)
            row, split = open_places[features[node]], splits[node] + 1
            row[:split] &= np.uint64(everywhere ^ (left << half))
            row[split:] &= np.uint64(everywhere ^ left)
    tables = [
        (open_places[i] & open_places[i + 1][:, None]).ravel() for i in range(0, width, 2)
    ]
    shifts = 1 + BIN_BITS * features.astype(np.int64)
    masks, limits = (BINS - 1) << shifts, splits.astype(np.int64) << shifts

    def find(codes: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
        left = tables[0].take(pairs[0])
        for table, pair in zip(tables[1:], pairs[1:]):
            left &= table.take(pair)
        left -= np.uint64(1)
        places = np.bitwise_count(left).astype(np.intp)
        for level in range(upper, levels):
            nodes = slice((1 << level) - 1, (2 << level) - 1)
            right = (codes & masks[nodes].take(places)) > limits[nodes].take(places)
            places <<= 1
            places |= right
        return places

    return find


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows' numbers in blocks of at least ``BLOCK``, but for the last."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch.column(0).to_numpy())
        rows += len(held[-1])
        if rows >= BLOCK:
            yield np.concatenate(held)
            held, rows = [], 0
    if rows:
        yield np.concatenate(held)


def times_drawn(random: np.random.Generator, rows: int) -> np.ndarray:
    """How often a tree's sample, drawn with replacement, has each row."""
    numbers = random.integers(0, 1 << 64, rows // 4 + 1, np.uint64).view(np.uint16)[:rows]
    times = np.zeros(rows, np.uint8)
    for limit in DRAWS:
        times += numbers >= limit
    return times.astype(float)


def class_counts(features: np.ndarray, splits: np.ndarray, width: int, seed: int) -> Callable:
    """For ``mapInArrow``: per tree, the classes of a task's rows by feature, node and bin."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [place_finder(f, s, width) for f, s in zip(features, splits)]
        cells = 2 * BINS * (splits.shape[1] + 1)
        counts = np.zeros((len(splits), width, cells))
        for number, codes in enumerate(blocks(batches)):
            # A row has to be drawn equally often at every level.
            random = np.random.Generator(np.random.SFC64([seed, TaskContext.get().partitionId(), number]))
            pairs = paired_bins(codes, width)
            bins = [(codes >> (BIN_BITS * i)) & (2 * BINS - 2) for i in range(width)]
            steps = [bins[0] | (codes & 1), *[after - before for before, after in zip(bins, bins[1:])]]
            for find, tree in zip(finders, counts):
                times = times_drawn(random, len(codes))
                cell = find(codes, pairs)
                cell *= 2 * BINS
                for feature, step in zip(tree, steps):
                    cell += step
                    feature += np.bincount(cell, times, cells)
        for number, tree in enumerate(counts):
            yield pa.RecordBatch.from_pydict({"tree": pa.array([number], pa.int32()), "counts": [tree.astype(np.int64).tobytes()]})

    return count


def mixture(counts: np.ndarray) -> np.ndarray:
    """Gini impurity times rows."""
    return 2 * counts[..., 0] * counts[..., 1] / np.maximum(counts.sum(axis=-1), 1)


def best_splits(counts: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and split of each node, and the share of class 1 on both sides.

    ``counts`` is by feature, node, bin and class. Each node may choose among
    as many random features as the root of their number. If none separates the
    classes, all its rows go left.
    """
    width, nodes = counts.shape[:2]
    below = counts.cumsum(axis=2)
    total = below[:, :, -1:]
    gain = mixture(total) - mixture(below) - mixture(total - below)
    gain[random.random((width, nodes)).argsort(axis=0).argsort(axis=0) >= ceil(sqrt(width))] = 0
    gain = gain.transpose(1, 0, 2).reshape(nodes, -1)
    features, splits = np.divmod(gain.argmax(axis=1), BINS)
    splits[gain.max(axis=1) <= 1e-9 * total[0, :, 0].sum(axis=1)] = BINS - 1
    left = below[features, np.arange(nodes), splits]
    sides = np.stack([left, total[0, :, 0] - left], axis=1).reshape(-1, 2)
    return features, splits, sides[:, 1] / np.maximum(sides.sum(axis=1), 1)


def split_chooser(width: int, seed: int) -> Callable:
    """For ``applyInArrow``: a tree's next level from the counts of all tasks."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            tree = batch.column("tree")[0].as_py()
            for counts in batch.column("counts"):
                total = total + np.frombuffer(counts.as_buffer(), np.int64)
        counts = total.reshape(width, -1, BINS, 2).astype(float)
        found = best_splits(counts, np.random.default_rng([seed, tree, counts.shape[1]]))
        values = {name: [v.tolist()] for name, v in zip(("features", "splits", "shares"), found)}
        yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), **values})

    return choose


def fit_forest(
    rows: DataFrame, medians: dict[str, float], label: str, num_trees: int, max_depth: int, seed: int
) -> Forest:
    """Grow ``num_trees`` trees of ``max_depth`` levels on the rows, with the keys of ``medians`` as features.

    Every tree learns from a sample of all rows, as large as the table and
    drawn with replacement. Medians stand for missing values. Up to ten
    features fit.
    """
    names, width = tuple(medians), len(medians)
    cuts = [i / BINS for i in range(1, BINS)]
    first = rows.agg(
        F.count(F.lit(1)),
        *[F.percentile_approx(F.col(c).cast("double"), cuts, QUANTILE_ACCURACY) for c in names],
    ).first()
    if not first[0]:
        raise ValueError("there are no rows to learn from")
    edges = np.array([found or [medians[c]] * len(cuts) for c, found in zip(names, first[1:])])
    nothing = np.zeros((num_trees, 0), np.int64)
    forest = Forest(names, np.array([*medians.values()]), edges, nothing, nothing, nothing)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *values, classes = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            yield pa.RecordBatch.from_pydict({"code": packed(edges, values) | classes})

    tasks = min(2 * rows.sparkSession.sparkContext.defaultParallelism, first[0] // BLOCK + 1)
    classes = (F.col(label) == 1).cast("long").alias("_class")
    codes = rows.select(*forest.filled(), classes).mapInArrow(encode, "code long").repartition(tasks)
    codes.persist(StorageLevel.MEMORY_AND_DISK)
    features = splits = nothing
    for _ in range(max_depth):
        level = (
            codes.mapInArrow(class_counts(features, splits, width, seed), "tree int, counts binary")
            .groupBy("tree")
            .applyInArrow(split_chooser(width, seed), "tree int, features array<long>, splits array<long>, shares array<double>")
            .collect()
        )
        level.sort(key=lambda tree: tree["tree"])
        features = np.hstack([features, [tree["features"] for tree in level]])
        splits = np.hstack([splits, [tree["splits"] for tree in level]])
    codes.unpersist()
    return Forest(names, forest.fills, edges, features, splits, np.array([tree["shares"] for tree in level]))
