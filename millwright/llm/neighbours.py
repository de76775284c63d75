"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree of the forest is a sorted array of long hash strings, one bit for
each random hyperplane. A query descends each tree to the entries that share
its longest prefix. If they are too few, it shortens the prefix by one bit in
all trees together, until the trees hold enough candidates; these are compared
exactly. The index is split into shards, each with a forest of its own, and
the queries into blocks, so neither side has to fit into one task.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.vectors import as_matrix, sign_codes, usable_vectors

#: Vectors in a shard of the index, and queries in a block.
SHARD_ROWS, BLOCK_QUERIES = 8_192, 4_096
TREES, HASH_BITS, SEED = 64, 64, 11
#: Part of a shard's vectors to compare at least. Vectors without any clusters need as many
#: as this for a recall above 0.9 (measured in the tests); clustered ones need far fewer.
CANDIDATE_SHARE = 0.55


class Forest:
    """Sorted hash strings of one shard's vectors."""

    def __init__(self, matrix: np.ndarray, trees: int = TREES) -> None:
        self.matrix, self.trees = matrix, trees
        codes = sign_codes(matrix, trees, HASH_BITS, SEED)
        self.order = np.argsort(codes, axis=0)
        self.codes = np.take_along_axis(codes, self.order, axis=0)

    def _ranges(self, codes: np.ndarray, prefix: int) -> np.ndarray:
        """First and last position of the entries that share a prefix, by query and tree."""
        rest = np.uint64((1 << (HASH_BITS - prefix)) - 1)
        ends = [
            (np.searchsorted(own, q & ~rest), np.searchsorted(own, q | rest, side="right"))
            for own, q in zip(self.codes.T, codes.T, strict=True)
        ]
        return np.array(ends).transpose(2, 0, 1)

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Positions of at least ``wanted`` vectors (or all) for each query."""
        codes = sign_codes(queries, self.trees, HASH_BITS, SEED)
        found: list[np.ndarray] = [np.empty(0, int)] * len(queries)
        waiting = np.arange(len(queries))
        for prefix in range(HASH_BITS, -1, -1):
            ranges = self._ranges(codes[waiting], prefix)
            enough = np.zeros(len(waiting), bool)
            for i in np.flatnonzero(np.diff(ranges, axis=2).sum((1, 2)) >= wanted):
                seen = np.zeros(len(self.matrix), bool)
                for tree, (start, end) in enumerate(ranges[i]):
                    seen[self.order[start:end, tree]] = True
                enough[i] = np.count_nonzero(seen) >= wanted
                if enough[i]:
                    found[waiting[i]] = np.flatnonzero(seen)
            waiting = waiting[~enough]
        return found


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = CANDIDATE_SHARE
) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of the ``queries``, nearest first.

    Both have ``vec_id`` (long) and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    Euclidean distance; ties go to the smaller ``vec_id``. Rows with a
    query's own id are no candidates for it. Vectors without an id and those that are null,
    zero, not finite or of another size take no part. A query id that repeats is
    searched once; candidates that repeat are listed each.
    """
    index = usable_vectors(vectors.where("vec_id is not null").select("vec_id", "embedding"))
    asked = (
        usable_vectors(queries.where("vec_id is not null").select(F.col("vec_id").alias("query_id"), "embedding"))
        .groupBy("query_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )
    shards, blocks = ceil(index.count() / SHARD_ROWS), ceil(asked.count() / BLOCK_QUERIES)

    def one_of(parts: int, column: str):
        return F.pmod(F.xxhash64(column), F.lit(max(1, parts)))

    def all_of(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, parts) - 1)).cast("array<long>"))

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        rows = {"query_id": [], "vec_id": [], "score": []}
        if len(index) and len(asked):
            ids, query_ids = index.column("vec_id").to_numpy(), asked.column("query_id").to_numpy()
            forest, queries = Forest(as_matrix(index.column("embedding"))), as_matrix(asked.column("embedding"))
            wanted = min(len(ids), max(10 * k, ceil(share * len(ids))))
            for query_id, query, near in zip(
                query_ids, queries, forest.candidates(queries, wanted), strict=True
            ):
                near = near[ids[near] != query_id]
                away = np.sqrt(((forest.matrix[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], away))[:k]
                rows["query_id"].append(np.full(len(best), query_id))
                rows["vec_id"].append(ids[near][best])
                rows["score"].append(away[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.empty(0, t), *rows[c]]).astype(t) for c, t in kinds.items()})

    keys = ["shard", "block", "dimensions"]
    found = (
        index.withColumn("shard", one_of(shards, "vec_id"))
        .withColumn("block", all_of(blocks))
        .groupBy(*keys)
        .cogroup(
            asked.withColumn("block", one_of(blocks, "query_id"))
            .withColumn("shard", all_of(shards))
            .groupBy(*keys)
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_distance))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all of them."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
