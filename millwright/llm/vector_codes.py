"""Compress vectors to a few bytes each, in whole numbers only.

Each vector is scaled to integers and cut into parts; each part is replaced by
the nearest of a small codebook's entries. Parts and entries are compared by
their Walsh-Hadamard transforms, whose squared distances are the true ones
times the transform's size. The first coefficients, those with few changes of
sign, hold most of a distance, so most entries are ruled out after a few of
them. All sums are exact, hence every run gives the same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.common import staged

PARTS, ENTRIES, SCALE, ROUNDS = 4, 256, 1024, 4
#: Parts compared at a time, and coefficients added between two eliminations.
CHUNK_ROWS, STEP = 4096, 4


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, whose length is a power of two, by ascending sign changes."""
    n, size = rows.shape
    signs = np.ones((1, 1), np.int64)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    half = 1
    while half < size:
        pairs = rows.reshape(n, size // (2 * half), 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([a + b, a - b], axis=2).reshape(n, size)
        half *= 2
    changes = (signs[:, 1:] != signs[:, :-1]).sum(1)
    return rows[:, np.argsort(changes)]


def transform_size(width: int) -> int:
    """The next power of two."""
    return 1 << (width - 1).bit_length()


def padded(rows: np.ndarray) -> np.ndarray:
    """The rows with zeros up to the size of their transform."""
    width = rows.shape[1]
    return np.pad(rows, ((0, 0), (0, transform_size(width) - width)))


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry; ties go to the lower index."""
    entries = walsh_hadamard(padded(book))
    size = entries.shape[1]
    indexes, distances = [], []
    for start in range(0, len(parts), CHUNK_ROWS):
        chunk = walsh_hadamard(padded(parts[start : start + CHUNK_ROWS]))
        sums = np.zeros((len(chunk), len(entries)), np.int64)
        for i in range(min(STEP, size)):
            sums += (chunk[:, i, None] - entries[:, i]) ** 2
        likely = sums.argmin(1)
        enough = ((chunk - entries[likely]) ** 2).sum(1)
        row, entry = np.nonzero(sums <= enough[:, None])
        sums = sums[row, entry]
        for i in range(STEP, size, STEP):
            ahead = slice(i, i + STEP)
            sums = sums + ((chunk[row, ahead] - entries[entry, ahead]) ** 2).sum(1)
            left = sums <= enough[row]
            row, entry, sums = row[left], entry[left], sums[left]
        least = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(chunk))))
        best = np.flatnonzero(sums == least[row])
        _, first = np.unique(row[best], return_index=True)
        indexes.append(entry[best[first]])
        distances.append(least // size)
    return np.concatenate(indexes), np.concatenate(distances)


def _matrix(column: pa.Array, books: np.ndarray) -> np.ndarray:
    """The integer vectors of a column, cut into parts: part, row, component."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return rows.reshape(len(column), books.shape[0], books.shape[2]).swapaxes(0, 1)


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry replaced by the rounded-down mean of its parts."""
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, rows in enumerate(_matrix(batch.column(0), books)):
                    slot = nearest_entries(rows, books[part])[0] + part * entries
                    counts += np.bincount(slot, minlength=len(counts))
                    np.add.at(sums, slot, rows)
        used = np.flatnonzero(counts)
        if len(used):
            columns = [used, counts[used], *sums[used].T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["slot", "n", *(f"sum{i}" for i in range(width))]
    found = vectors.select("vector").mapInArrow(totals, ", ".join(f"{name} long" for name in names))
    rows = found.groupBy("slot").agg(*[F.sum(name) for name in names[1:]]).collect()
    books = books.copy()
    for slot, count, *sums in rows:
        books[slot // entries, slot % entries] = [total // count for total in sums]
    return books


def compress(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    scale: int = SCALE,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """The codes of all ``vectors`` and the codebooks: part, entry, component.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Rows whose vector is null or holds null or non-finite components
    are left out. Components become ``floor(scale * x)``. Codebooks start as
    the parts of the vectors with the smallest ids (null last) and are
    improved ``rounds`` times. With vectors of several sizes, the shorter ones
    count as if zeros followed. Repeated rows have rows of their own.

    Returns ``vec_id``, ``label``, ``code`` (a byte for each part) and
    ``error``, the squared distance from the integer vector to what its code
    stands for. Raises ValueError where components are too large for exact
    sums in 64 bits.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte names one of at most 256 entries")
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = staged(vectors.where(finite).select("vec_id", "label", scaled.alias("vector")), "vector-codes")
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    size, most = kept.agg(F.max(F.size("vector")), F.max(largest)).first()
    width = max(1, -(-(size or 0) // parts))
    if (most or 0) > 2**30 // transform_size(width):
        raise ValueError("components are too large for exact distances")
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(parts * width) - F.size("vector"))
    kept = kept.withColumn("vector", F.concat("vector", zeros))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(-1, parts, width).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        books = _improved(kept, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [
                    nearest_entries(rows, books[part])
                    for part, rows in enumerate(_matrix(batch.column(2), books))
                ]
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                error = sum(distance for _, distance in found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(map(bytes, codes), pa.binary()), pa.array(error)],
                    ["vec_id", "label", "code", "error"],
                )

    schema = kept.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
    return kept.mapInArrow(encode, schema.schema), books


def restored(codes: DataFrame, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the ``embedding`` that each code stands for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, len(books))
            vectors = np.concatenate([book[code[:, part]] for part, book in enumerate(books)], axis=1)
            embedding = pa.array(list((vectors + 0.5) / scale), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), embedding], ["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(decode, "vec_id long, embedding array<double>")


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` as hex digits, with error totals by label.

    ``codebooks_sha256`` identifies the codebooks: it is the checksum of their
    components in decimal, by part, entry and position, joined by commas.
    """
    codes, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    codes = staged(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
