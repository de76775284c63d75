"""Near-duplicate embeddings: sign hashing, exact cosines and connected components.

Each vector gets a code in several tables: on which sides of the table's
random hyperplanes it lies. Vectors that are equal in a table's code meet and
are compared exactly. Equal vectors are compared once, as one vector with a
number of copies, and a code that very many vectors share is split into
chunks that are compared pair by pair, each pair of chunks in its own block.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from millwright.llm.common import connected_components, local_roots, staged
from millwright.llm.vectors import as_matrix, sign_codes, usable_vectors

#: Chance to miss a pair that is exactly as similar as asked for; closer pairs are missed less.
MISS = 1e-6
#: Vectors of one code that are compared at once, and vectors that a task gathers.
CHUNK_ROWS, TASK_ROWS = 1_024, 20_000
SEED = 23


def _tables(vectors: int, cosine: float) -> tuple[int, int]:
    """Hyperplanes in a table, so that codes hold few vectors, and tables for the recall."""
    bits = min(48, max(8, ceil(log2(max(1, vectors) / 64))))
    same_code = (1 - acos(cosine) / pi) ** bits
    return bits, ceil(log(MISS) / log(1 - same_code))


def _compare(rows: pa.Table, cosine: float) -> pa.Table:
    """Links between the vectors of each bucket: by vector, their number and one to follow."""
    ids, copies = rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy()
    matrix, codes = as_matrix(rows.column("embedding")), as_matrix(rows.column("codes"))
    matrix /= np.sqrt((matrix**2).sum(axis=1, keepdims=True))
    chunk, table = rows.column("chunk").to_numpy(), rows.column("table").to_numpy()
    bucket = np.stack([rows.column(c).to_numpy() for c in ("label", "table", "code", "low", "high")])
    order = np.lexsort(bucket)
    starts = np.flatnonzero(np.diff(bucket[:, order], axis=1, prepend=-1).any(axis=0))
    links, ends = np.zeros(len(ids), np.int64), [np.empty((2, 0), int)]
    for members in np.split(order, starts[1:]):
        if len(members) < 2:
            continue
        near = np.triu(matrix[members] @ matrix[members].T >= cosine, 1)
        first = members[0]
        if bucket[3, first] != bucket[4, first]:  # each chunk is compared with itself elsewhere
            near &= chunk[members][:, None] != chunk[members]
        a, b = (members[side] for side in np.nonzero(near))
        ends.append(np.stack([a, b]))
        new = np.ones(len(a), bool)
        for earlier in range(table[first]):
            new &= codes[a, earlier] != codes[b, earlier]
        np.add.at(links, a[new], copies[b[new]])
        np.add.at(links, b[new], copies[a[new]])
    root = local_roots(len(ids), *np.concatenate(ends, axis=1))
    told = (links > 0) | (root != np.arange(len(ids)))
    return pa.table({"vec_id": ids[told], "links": links[told], "near_id": ids[root[told]]})


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """How many others each vector is linked with, and the component it belongs to.

    ``vectors`` has ``vec_id`` (long), ``embedding`` and ``label``; other
    columns are ignored. Vectors link if their labels are equal and not null
    and their cosine is at least ``cosine``. Returns for every row ``vec_id``,
    ``n_links``, ``component_id`` (the smallest ``vec_id`` reachable) and
    ``kept``, true for the one vector of each component to keep. Null, zero
    and non-finite vectors and null labels link with nothing. Rows
    without an id link with nothing either, have no component and are kept.
    Different vectors with the same id share their links, which are added up.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long"), "embedding")
    distinct = staged(
        usable_vectors(rows.where("label is not null and vec_id is not null"))
        .groupBy("label", "embedding", "dimensions")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "similar-vectors",
    )
    bits, tables = _tables(distinct.count(), cosine)

    def with_codes(batches):
        for batch in batches:
            if len(batch):
                table = pa.Table.from_batches([batch])
                sizes = table.column("dimensions").to_numpy()
                for size in np.unique(sizes):
                    part = table.filter(pa.array(sizes == size))
                    codes = sign_codes(as_matrix(part.column("embedding")), tables, bits, SEED)
                    part = part.append_column("codes", pa.array(list(codes.astype(np.int64))))
                    yield from part.to_batches()

    schema = StructType([*distinct.schema, StructField("codes", ArrayType(LongType()))])
    coded = distinct.mapInArrow(with_codes, schema).select("*", F.posexplode("codes").alias("table", "code"))
    bucket = ["label", "dimensions", "table", "code"]
    large = (
        coded.groupBy(*bucket)
        .count()
        .where(F.col("count") > CHUNK_ROWS)
        .select(*bucket, F.ceil(F.col("count") / CHUNK_ROWS).alias("chunks"))
    )
    chunks = F.coalesce("chunks", F.lit(1))
    placed = (
        coded.join(large, bucket, "left")
        .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
    )
    tasks = max(1, ceil(distinct.count() * tables / TASK_ROWS))
    compared = staged(
        placed.withColumn("task", F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(tasks)))
        .groupBy("task", "dimensions")
        .applyInArrow(lambda found: _compare(found, cosine), "vec_id long, links long, near_id long"),
        "similar-vectors",
    )
    links = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    roots = connected_components(compared.select(F.col("vec_id").alias("a"), F.col("near_id").alias("b")))
    groups = (
        distinct.join(links, "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "embedding",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
        )
    )
    known = F.col("vec_id").isNotNull()
    component = F.when(known, F.coalesce("component_id", "vec_id"))
    return rows.join(groups, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce(F.when(known, F.col("n_links")), F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def run_near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table, within labels."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
