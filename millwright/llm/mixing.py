"""Mix text sources to target weights by balanced sampling with the cube method.

A source's target and size give every document of it the same rate: how often
the mix should take it. The whole part of the rate is taken at once. What is
left is a chance below one, and the cube method rounds all chances to 0 or 1
without changing the totals: it moves three chances at a time along the line
that keeps both the expected number of documents and of words, until one of
them is 0 or 1. A very long document would hardly move beside two short ones,
so each of those is decided first, against all others of its block together.
Blocks of documents do this in parallel and leave at most two
undecided documents each; these meet in ever fewer blocks, until one block of
a source decides its last two by chance alone.
"""

from __future__ import annotations

import random
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.common import staged

#: Documents of one source that a block decides.
BLOCK_DOCUMENTS = 20_000
#: A document with more than this part of its block's words is a long one.
LONG_SHARE = 1 / 2000


def word_count(text: str) -> Column:
    """Words of a text column, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``documents`` of each source.

    Sources in code-point order, null last, get the ``weights`` in turn and
    share the total size by them. No target exceeds ``most`` times its
    source's size; the others share what that leaves. All window functions
    here run over one row for each source.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    ).withColumn("limit", F.col("source_size") * most)
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - full) / sharing
    return (
        totals.withColumn("share", share)
        .withColumn("share", F.max("share").over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("limit").cast("double"), F.col("share") * F.col("weight")).alias("target"),
            "documents",
        )
    )


def _move(a: float, b: float, c: float, step: tuple[float, float, float], rng: random.Random):
    """Three chances moved along ``step`` or against it until one is 0 or 1; unbiased."""
    ahead = min((1 - p) / s if s > 0 else -p / s for p, s in zip((a, b, c), step, strict=True) if s)
    back = min(p / s if s > 0 else (p - 1) / s for p, s in zip((a, b, c), step, strict=True) if s)
    by = ahead if rng.random() * (ahead + back) < back else -back
    moved = (p + by * s for p, s in zip((a, b, c), step, strict=True))
    return [0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p for p in moved]


def decide_long(sizes: np.ndarray, chances: np.ndarray, rng: random.Random) -> np.ndarray:
    """The chances with those of long documents rounded to 0 or 1, longest first.

    All other chances of the block move against a long document's, in such
    proportions that the expected numbers of documents and of words stay.
    """
    chances = chances.copy()
    order = np.argsort(-sizes, kind="stable")
    for i in order[: np.count_nonzero(sizes > LONG_SHARE * sizes.sum())]:
        while 0 < chances[i] < 1:
            give = chances * (1 - chances)
            give[i] = 0
            moments = [(give * sizes**power).sum() for power in (0, 1, 2)]
            spread = moments[0] * moments[2] - moments[1] ** 2
            if spread <= 1e-9 * moments[0] * moments[2]:
                break  # all others are alike, so only one of the two totals could be kept
            level = (moments[1] * sizes[i] - moments[2]) / spread
            slope = (moments[1] - moments[0] * sizes[i]) / spread
            step = give * (level + slope * sizes)
            step[i] = 1
            moving = step != 0
            up = np.where(step > 0, 1 - chances, chances)[moving] / abs(step[moving])
            down = np.where(step > 0, chances, 1 - chances)[moving] / abs(step[moving])
            ahead, back = up.min(), down.min()
            chances += step * (ahead if rng.random() * (ahead + back) < back else -back)
            chances[chances < 1e-9] = 0
            chances[chances > 1 - 1e-9] = 1
    return chances


def round_chances(
    sizes: list[int], chances: list[float], rng: random.Random, finish: bool
) -> list[float]:
    """The chances with all but at most two rounded to 0 or 1, or all if ``finish`` is set.

    Keeps the sum of the chances and of chance times size until at most two are left.
    """
    chances = decide_long(np.array(sizes, float), np.array(chances, float), rng).tolist()
    active: list[int] = []
    for i, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        active.append(i)
        if len(active) == 3:
            x, y, z = (sizes[j] for j in active)
            step = (z - y, x - z, y - x) if x != y or y != z else (1, -1, 0)
            moved = _move(*(chances[j] for j in active), step, rng)
            for j, p in zip(active, moved, strict=True):
                chances[j] = p
            active = [j for j in active if 0 < chances[j] < 1]
    if finish and len(active) == 2:  # the number of documents still holds
        i, j = active
        chances[i], chances[j], _ = _move(chances[i], chances[j], 0, (1, -1, 0), rng)
    for i in active if finish else ():
        if 0 < chances[i] < 1:
            chances[i] = float(rng.random() < chances[i])
    return chances


def _round_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    block = block.sort_by([("doc_id", "ascending"), ("size", "ascending")])
    rng = random.Random("/".join(str(part.as_py()) for part in key))
    chances = round_chances(
        block.column("size").to_pylist(), block.column("chance").to_pylist(), rng, key[-1].as_py() == 1
    )
    at = block.schema.get_field_index("chance")
    return block.set_column(at, "chance", pa.array(chances, pa.float64()))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored. Returns for every row ``doc_id``, ``size`` (words), the
    ``source_size`` and ``target`` of its source, ``copies`` (0 to ``most``)
    and ``taken``, size times copies. The same rows always give the same mix.
    Documents without words can be taken, but add nothing.
    """
    sizes = staged(docs.select("doc_id", "source", word_count("text").alias("size")), "mixing")
    targets = staged(source_targets(sizes, weights, most), "mixing")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    renamed = targets.withColumnRenamed("source", "own")
    undecided = (
        sizes.join(renamed, F.col("source").eqNullSafe(F.col("own")))
        .drop("own")
        .withColumn("whole", F.floor(rate))
        .withColumn("chance", rate - F.col("whole"))
    )
    largest = targets.agg(F.max("documents")).first()[0] or 0
    decided, in_block = [], 1 / BLOCK_DOCUMENTS
    while True:
        blocks = F.ceil(F.col("documents") * in_block)
        rounded = staged(
            undecided.withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
            .groupBy("source", "block", "blocks")
            .applyInArrow(_round_block, undecided.withColumns({"blocks": blocks, "block": blocks}).schema),
            "mixing",
        ).select(undecided.columns)
        decided.append(rounded.where("chance in (0, 1)"))
        undecided = rounded.where("chance not in (0, 1)")
        if ceil(largest * in_block) <= 1:
            break
        in_block *= 2 / BLOCK_DOCUMENTS
    result = decided[0]
    for more in decided[1:]:
        result = result.union(more)
    copies = F.col("whole") + F.col("chance").cast("long")
    return result.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (F.col("size") * copies).alias("taken"),
    )


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, columns as they are.

    Rows that repeat a ``doc_id`` are all taken as often as the least of them.
    """
    taken = (
        mix_sources(docs, weights, most)
        .where("copies > 0")
        .groupBy(F.col("doc_id").alias("_taken_id"))
        .agg(F.min("copies").cast("int").alias("_copies"))
    )
    return (
        docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(docs.columns)
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table to source weights of 1, 2 and 3 in turn."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
