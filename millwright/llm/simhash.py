"""Near-duplicate texts by SimHash fingerprints and ball hashing.

A text's fingerprint has 64 bits, each the majority vote of its word shingles'
hashes. Two fingerprints within ``max_bits`` of each other always share a
variant within half that distance of both. So every fingerprint stands for all
its variants within half the distance, equal variants meet, and the
fingerprints that meet are verified and linked.

Only distinct fingerprints take part, and they are sent to the groups of
variants that share their first bits, not to each variant on its own: the
variants themselves are made inside the group. That shuffles tens of rows for
each fingerprint instead of thousands. All fingerprints that meet in one
variant are within ``max_bits`` of each other, so a chain through them links
the same components as all their pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millwright.llm.common import connected_components, local_roots, staged

HASH_SEED = 42
#: Variants that one group of fingerprints makes at a time.
VARIANTS_AT_ONCE = 2_000_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: 0 without words, one shingle if it has too few."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, shingles)], "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            marks = np.array(marks, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks)], ["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _masks(bits: int, most: int) -> np.ndarray:
    """All numbers of ``bits`` bits that have at most ``most`` bits set, fewest first."""
    sets = (c for size in range(most + 1) for c in combinations(range(bits), size))
    return np.array([sum(1 << bit for bit in c) for c in sets], np.uint64)


def _meetings(
    prints: np.ndarray, at: np.ndarray, flips: np.ndarray, free: int
) -> Iterator[np.ndarray]:
    """Pairs of positions in ``prints`` that share a variant.

    ``at`` are positions whose variants are wanted, ``flips`` the bits that
    each may still flip among its lowest ``free`` bits; the bits above are
    fixed. Too many variants are halved by fixing one more bit.
    """
    sizes = [sum(comb(free, k) for k in range(f + 1)) for f in range(flips.max(initial=0) + 1)]
    if len(at) < 2:
        return
    if free and np.array(sizes)[flips].sum() > VARIANTS_AT_ONCE:
        bit = (prints[at] >> np.uint64(free - 1)) & np.uint64(1)
        for value in (0, 1):
            left = flips - (bit != value)
            yield from _meetings(prints, at[left >= 0], left[left >= 0], free - 1)
        return
    low = prints[at] & np.uint64((1 << free) - 1)
    masks = _masks(free, int(flips.max()))
    variants, owners = [], []
    for f in np.unique(flips):
        own = flips == f
        variants.append((low[own][:, None] ^ masks[None, : sizes[f]]).ravel())
        owners.append(np.repeat(at[own], sizes[f]))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    same = np.flatnonzero(variant[1:] == variant[:-1])
    if len(same):
        yield np.unique(np.sort(np.stack([owner[same], owner[same + 1]], 1), axis=1), axis=0)


def linked_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all ``fingerprint`` values within ``max_bits`` of each other.

    ``prints`` holds distinct values and ``max_bits`` is even. The links lead
    from each fingerprint to one it is connected with, not to every near one.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: variants lie within half of it")
    half = max_bits // 2
    variants = prints.count() * sum(comb(64, k) for k in range(half + 1))
    bits = min(30, max(1, ceil(log2(max(2, variants / VARIANTS_AT_ONCE)))))
    free = 64 - bits

    def link(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        found = group.column("fingerprint").to_numpy().view(np.uint64)
        away = np.bitwise_count((found >> np.uint64(free)) ^ np.uint64(key[0].as_py()))
        pairs = list(_meetings(found, np.arange(len(found)), half - away.astype(int), free))
        a, b = np.concatenate([np.empty((0, 2), int), *pairs]).T
        near = np.bitwise_count(found[a] ^ found[b]) <= max_bits
        root = local_roots(len(found), a[near], b[near])
        linked = np.flatnonzero(root != np.arange(len(found)))
        ends = (found[linked].view(np.int64), found[root[linked]].view(np.int64))
        return pa.table(dict(zip("ab", ends, strict=True)))

    masks = F.array(*[F.lit(int(m)) for m in _masks(bits, half)])
    first = F.shiftrightunsigned("fingerprint", free)
    sent = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", first.bitwiseXOR(F.col("mask").cast("long")).alias("first_bits")
    )
    return sent.groupBy("first_bits").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` of the group, for every row, repeated rows
    included. Texts that are null, empty or without words have fingerprint
    zero and form a group like any other. A null ``doc_id`` never names a
    group that has another id.
    """
    marks = staged(fingerprints(docs, shingle_words), "simhash")
    roots = connected_components(
        linked_fingerprints(marks.select("fingerprint").distinct(), max_bits)
    )
    rooted = marks.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near duplicates: the smallest ``doc_id`` of each group stays.

    Columns and the other rows stay as they are. Rows that repeat a
    ``doc_id`` count as one document and stay or go together.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(staged(others, "simhash"), "doc_id", "left_anti").select(docs.columns)


def run_near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate texts in the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
