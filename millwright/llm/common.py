"""Steps that several corpus operators share: staged tables and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millwright.session import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def signed_hash(text: bytes, seed: int = 0) -> int:
    """A hash of 64 bits as Spark's long type holds it."""
    value = xxh64_intdigest(text, seed)
    return value - (1 << 64) if value >> 63 else value


@contextmanager
def _freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Drop the shuffle files of each query that runs inside as soon as it ends."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    Cuts the lineage: the rows survive lost executors, later steps that use
    them more than once agree on them, and their shuffle files are freed.
    """
    return _written(df, run_dir(df.sparkSession, job))


def _written(df: DataFrame, path: str) -> DataFrame:
    with _freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``staged`` whose tables are removed when the block ends."""
    folder = run_dir(spark, job)
    numbers = count()
    try:
        yield lambda df: _written(df, f"{folder}/{next(numbers)}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by ``a[i] - b[i]``: the smallest node reachable from each."""
    root = np.arange(n)
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, root[root]):
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two long columns, ``a`` and ``b``; the result has ``node``
    and ``root``, one row for each node that has a link to another. Rounds of
    the large-star and small-star steps turn every component into a star
    around its smallest node; each round only aggregates and joins narrow
    rows, so a node with very many links is pre-aggregated and then split by
    the skew join. Every round is staged.
    """
    stars = staged(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(),
        "components",
    )
    state = _state(stars)
    while True:
        around = stars.union(stars.select("root", "node"))
        nearest = around.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            around.join(nearest, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        )
        nearest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(nearest, "node").where(F.col("root") != F.col("least"))
        stars = staged(
            small.select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(nearest.select("node", "least"))
            .distinct(),
            "components",
        )
        before, state = state, _state(stars)
        if state == before:
            return stars


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
