"""Pack documents into batches of similar length, with as little padding as possible.

The lengths of all documents form one global histogram. Dynamic programming
over it chooses the boundaries of the length buckets that minimise padding.
Inside each bucket, documents fill batches up to a token budget.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.common import staged
from millwright.llm.mixing import word_count

BUCKETS, BATCH_TOKENS = 16, 16_384
#: Documents that are numbered together within a bucket.
STREAM_DOCUMENTS = 50_000


def _bin(length: str) -> Column:
    """Lengths below 256 have bins of their own; above, each doubling has 128 bins.

    So the histogram has a few thousand rows at most, however long texts get.
    """
    spare = F.greatest(F.length(F.bin(length)) - 8, F.lit(0))
    return spare * 256 + F.call_function("shiftright", F.col(length), spare)


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``lengths`` ascend; ``counts`` says how many documents have each.
    """
    below = np.concatenate([[0], np.cumsum(counts)])
    n = len(lengths)
    padded = np.concatenate([[0], lengths * below[1:]])  # all of the first i padded to length i
    best, starts = padded.copy(), []
    for _ in range(min(buckets, n) - 1):
        new, start = best.copy(), np.zeros(n + 1, int)
        for i in range(1, n + 1):
            cost = best[:i] + lengths[i - 1] * (below[i] - below[:i])
            start[i] = cost.argmin()
            new[i] = cost[start[i]]
        best = new
        starts.append(start)
    bounds, i = [], n
    for start in reversed(starts):
        if i:
            bounds.append(int(lengths[i - 1]))
            i = start[i]
    if i:
        bounds.append(int(lengths[i - 1]))
    return bounds[::-1]


def pack(lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """The bucket and batch of every row of ``lengths`` (``doc_id`` and ``length``).

    Adds ``padded_length``, the length that its bucket pads to; ``batch``, a
    number within the bucket from 0; and ``place`` in the batch from 0. A
    batch's padded documents stay within ``batch_tokens``; a document longer
    than that has a batch of its own. A null length counts as 0. All batches
    but the last of a bucket are full.
    """
    rows = staged(
        lengths.select("doc_id", F.coalesce("length", F.lit(0)).cast("long").alias("length")), "packing"
    )
    histogram = (
        rows.groupBy(_bin("length").alias("bin"))
        .agg(F.max("length").alias("length"), F.count("*").alias("documents"))
        .orderBy("length")
        .toPandas()
    )
    counts = histogram["documents"].to_numpy(np.int64)
    bounds = best_boundaries(histogram["length"].to_numpy(np.int64), counts, buckets) or [0]
    streams = max(1, ceil(counts.sum() / STREAM_DOCUMENTS))
    placed = rows.withColumns(
        {
            "padded_length": F.array_min(
                F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b >= F.col("length"))
            ),
            "stream": F.pmod(F.xxhash64("doc_id"), F.lit(streams)),
        }
    )
    earlier = Window.partitionBy("padded_length").orderBy("stream")
    offsets = (
        placed.groupBy("padded_length", "stream")
        .count()
        .withColumn("offset", F.sum("count").over(earlier) - F.col("count"))
        .drop("count")
    )
    in_stream = Window.partitionBy("padded_length", "stream").orderBy("doc_id", "length")
    capacity = F.greatest(F.lit(1), F.floor(batch_tokens / F.greatest("padded_length", F.lit(1))))
    number = F.col("offset") + F.row_number().over(in_stream) - 1
    return (
        placed.join(offsets, ["padded_length", "stream"])
        .withColumn("number", number)
        .select(
            "doc_id",
            "length",
            "padded_length",
            F.floor(F.col("number") / capacity).alias("batch"),
            (F.col("number") % capacity).alias("place"),
        )
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """``pack`` for documents, whose length is their number of words."""
    return pack(docs.select("doc_id", word_count("text").alias("length")))


def run_length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length buckets and batches of the whole ``documents`` table."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
