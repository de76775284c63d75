"""Find lines that are a few words away from an earlier line.

A line may have one word inserted, dropped or replaced for every ``EDIT_SHARE``
of its words. Leaving out that many words in all possible ways would give far too
many variants of a long line, so variants are made of a summary: the line's
rarest pairs of neighbouring words. ``k`` edits change at most ``2 k`` pairs. So
of the ``2 k + 1`` rarest pairs every variant leaves out ``2 k``, and lines that are
alike have a variant, the pair that is left, in common. This loses no line.

How rare a pair is follows from how often its words occur in the corpus. A
common phrase is therefore no variant of lines that have anything rarer.

Lines with a common variant are compared with the ``EARLIEST`` lines that have it,
which settles most repeats however many there are. Only the others are
compared with all other earlier lines of the variant. Each word flips one of 256 bits
of its line, and a pair of lines whose bits differ in more places than edits explain
is passed over before its edit distance is taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.line_hashes import Lines, hashed_lines, mixed

#: Words of a line for each edit.
EDIT_SHARE = 10
#: Lines of each variant that all its others are compared with first.
EARLIEST = 16
#: Columns with 64 bits each that the words of a line flip.
ODD = ["odd0", "odd1", "odd2", "odd3"]
#: Words are counted in so many slots, a power of two.
SLOTS = 1 << 16
#: Size of the bit map of wanted lines, a power of two: 4 MB.
FILTER_BITS = 1 << 25


def slot_weights(uses: DataFrame) -> np.ndarray:
    """How common the words of each slot are, 0 to 127, from ``slot`` and ``uses``."""
    counted = uses.groupBy("slot").agg(F.sum("uses").alias("uses")).toPandas()
    weights = np.zeros(SLOTS, np.uint64)
    weights[counted["slot"].to_numpy(int)] = 2 * np.log2(1 + counted["uses"].to_numpy(float))
    return weights


def rarest_pairs(lines: Lines, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of the variants of all ``lines``."""
    line = np.repeat(np.arange(len(lines.size)), lines.size)
    inside = np.flatnonzero((line[:-1] == line[1:]) & (lines.size >= EDIT_SHARE)[line[:-1]])
    line, first, second = line[inside], lines.words[inside], lines.words[inside + 1]
    common = weights[first & np.uint64(SLOTS - 1)] + weights[second & np.uint64(SLOTS - 1)]
    ranked = common << np.uint64(56) | mixed(first * np.uint64(3) + second) >> np.uint64(8)
    # One number sorts by line and rank, several times as fast as two; its 40 bits of rank tell a line's pairs apart.
    order = np.argsort(line.astype(np.uint64) << np.uint64(40) | ranked >> np.uint64(24))
    ranked, line = ranked[order], line[order]
    new = np.diff(line, prepend=-1) != 0
    new[1:] |= ranked[1:] != ranked[:-1]
    ranked, line = ranked[new], line[new]
    place = np.arange(len(line)) - np.repeat(*_runs(line))
    kept = place <= 2 * (lines.size[line] // EDIT_SHARE)
    return line[kept], ranked[kept]


def _runs(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start = np.flatnonzero(np.diff(line, prepend=-1))
    return start, np.diff(start, append=len(line))


def _summaries(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Key, number of words, bits and variants of every line that may have edits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in hashed_lines(batch.column(0)):
                line, variants = rarest_pairs(lines, weights)
                own, _ = _runs(line)
                bits = np.uint64(1) << (lines.words >> np.uint64(58))
                side = lines.words >> np.uint64(56) & np.uint64(3)
                odd = [np.bitwise_xor.reduceat(bits * (side == i), lines.start) for i in range(len(ODD))]
                offsets = pa.array(np.append(own, len(line)).astype(np.int32))
                columns = [
                    pa.array(lines.key[line[own]].view(np.int64)),
                    pa.array(lines.size[line[own]].astype(np.int32)),
                    *[pa.array(o[line[own]].view(np.int64)) for o in odd],
                    pa.ListArray.from_arrays(offsets, pa.array(variants.view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "words", *ODD, "variants"])

    texts = docs.select(F.col("text").cast("binary"))
    odd = ", ".join(f"{name} long" for name in ODD)
    return texts.mapInArrow(run, f"key long, words int, {odd}, variants array<long>")


def _codes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``code`` of the ``wanted`` lines: one character for each word.

    The edit distance of two codes is that of the lines; different words share a
    character once in a million. A bit map of fixed size tells the tasks which
    keys may be wanted, so few other lines are shuffled; the join then decides.
    """
    slot = F.col("key").bitwiseAND(FILTER_BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    bits = wanted.groupBy(F.shiftright(slot, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toPandas()
    filled = np.zeros(FILTER_BITS // 64, "<i8")
    filled[bits["place"].to_numpy(int)] = bits["bits"]
    maybe = filled.view(np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in hashed_lines(batch.column(0)):
                slot = (lines.key & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                found = np.flatnonzero((maybe[slot >> 3] >> (slot & 7) & 1) & (lines.size >= EDIT_SHARE))
                letters = (0x10000 + (lines.words & np.uint64(0xFFFFF))).astype("<u4")
                spans = zip(lines.start[found].tolist(), lines.size[found].tolist(), strict=True)
                codes = [letters[start : start + size].tobytes().decode("utf-32-le") for start, size in spans]
                columns = [pa.array(lines.key[found].view(np.int64)), pa.array(codes, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "code"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(run, "key long, code string")
    return found.join(wanted, "key", "left_semi").dropDuplicates(["key"])


def _edits(a: str, b: str) -> Column:
    return F.expr(f"least({a}.words, {b}.words) div {EDIT_SHARE}").cast("int")


def _may_be_alike(a: str, b: str) -> Column:
    """Whether ``b`` is earlier, and neither length nor bits rule the pair out.

    A replaced word flips two bits; a word that is added or dropped flips one.
    """
    edits, longer = _edits(a, b), F.expr(f"abs({a}.words - {b}.words)")
    flipped = F.expr(" + ".join(f"bit_count({a}.{name} ^ {b}.{name})" for name in ODD))
    return (
        F.expr(f"{b}.first < {a}.first")
        & (longer <= edits)
        & (flipped <= 2 * edits - longer)
    )


def near_lines(
    docs: DataFrame, firsts: DataFrame, weights: np.ndarray, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``key`` of the lines of ``docs`` that are alike an earlier line but not equal to it.

    ``firsts`` has the ``key`` of every line and ``first``, its first place.
    """
    lines = stage(_summaries(docs, weights))
    variants = lines.select("key", F.explode("variants").alias("variant"))
    shared = variants.groupBy("variant").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    shared = stage(shared.where("low != high").select("variant"))
    met = stage(variants.join(shared, "variant", "left_semi").distinct())
    about = lines.drop("variants").join(met.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    met = stage(met.join(about.join(firsts, "key"), "key"))

    pair = [F.col("a.key").alias("later"), F.col("b.key").alias("earlier"), _edits("a", "b").alias("edits")]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compared(a: DataFrame, b: DataFrame) -> DataFrame:
        same = F.col("a.variant") == F.col("b.variant")
        return stage(a.alias("a").join(b.alias("b"), same & _may_be_alike("a", "b")).select(*pair).distinct())

    def alike(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.explode(F.array("later", "earlier")).alias("key")).distinct()
        codes = stage(_codes(docs, stage(ends)))
        # The pairs take little room but much time, so they are dealt by number, not by size.
        both = (
            pairs.repartition(tasks, "later", "earlier")
            .join(codes.select(F.col("key").alias("later"), F.col("code").alias("a")), "later")
            .join(codes.select(F.col("key").alias("earlier"), F.col("code").alias("b")), "earlier")
        )
        return stage(both.where("levenshtein(a, b, edits) >= 0").select(F.col("later").alias("key")).distinct())

    rank = F.row_number().over(Window.partitionBy("variant").orderBy("first"))
    earliest = stage(met.withColumn("rank", rank).where(F.col("rank") <= EARLIEST))
    settled = alike(compared(met, earliest))
    more = earliest.where(F.col("rank") == EARLIEST).select("variant", F.col("first").alias("last"))
    further = met.join(more, "variant").where(F.col("first") > F.col("last"))
    return settled.union(alike(compared(further.join(settled, "key", "left_anti"), further)))
