"""Drop lines that repeat an earlier line of the corpus, exactly or but for one word in ten.

Lines are compared by their lower-cased words. Equal lines share a key.
``near_lines`` finds the others: it joins lines on what is left of them when
words are left out, and verifies the edit distance. The earliest line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.common import short_lived, staged
from millwright.llm.line_hashes import hashed_lines
from millwright.llm.near_lines import EDIT_SHARE, SLOTS, near_lines, slot_weights

#: Lines with fewer words must be equal: one word is a large part of them.
EDIT_WORDS = EDIT_SHARE


def _line_table(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (hash of the text), ``line`` and ``key`` of every line that has words.

    Each task adds rows with ``slot`` and ``uses`` that count its words.
    """
    places = [("doc_id", pa.int64()), ("version", pa.int64()), ("line", pa.int32()), ("key", pa.int64())]
    schema = pa.schema([*places, ("slot", pa.int32()), ("uses", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for lines in hashed_lines(batch.column(2)):
                uses += np.bincount((lines.words & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
                columns = [
                    *[column.take(pa.array(lines.row)) for column in batch.columns[:2]],
                    pa.array(lines.number.astype(np.int32)),
                    pa.array(lines.key.view(np.int64)),
                    *[pa.nulls(len(lines.key), kind) for kind in schema.types[4:]],
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
        slots = np.flatnonzero(uses)
        columns = [pa.nulls(len(slots), kind) for kind in schema.types[:4]]
        columns += [pa.array(slots.astype(np.int32)), pa.array(uses[slots])]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, version long, line int, key long, slot int, uses long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``lines``, the numbers (from 0) of its lines that repeat earlier ones.

    Earlier means in a document with a smaller ``doc_id``, or further up in
    the same one; documents without an id come first. ``version``, a hash of the
    text, tells different texts with the same id (or none) apart and orders them. A line may differ from the
    earlier one by a word for every ten words of the shorter of the two, so lines
    of fewer than ``EDIT_WORDS`` words only repeat lines with the same words. Lines
    without words never count as repeats.
    """
    with short_lived(docs.sparkSession, "lines") as stage:
        table = stage(_line_table(docs))
        lines = table.where("slot is null").select(F.struct("doc_id", "version", "line").alias("place"), "key")
        firsts = stage(lines.groupBy("key").agg(F.min("place").alias("first")))
        weights = slot_weights(table.where("slot is not null"))
        near = near_lines(docs, firsts, weights, stage).distinct().withColumn("near", F.lit(True))
        repeats = (
            lines.join(firsts.join(near, "key", "left"), "key")
            .where(F.col("near") | ~F.col("place").eqNullSafe(F.col("first")))
            .groupBy("place.doc_id", "place.version")
            .agg(F.collect_set("place.line").alias("lines"))
        )
        return staged(repeats, "lines")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones; see ``repeated_lines``.

    Texts keep their other lines as they are, and ``n_chars`` follows the
    text if there is such a column. Documents left without any words go;
    those that had none before stay. Rows with the same ``doc_id`` (or none)
    and the same text lose the same lines. Adds ``dropped_lines``.
    """
    repeats = repeated_lines(docs).select(
        F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), F.col("lines").alias("_lines")
    )

    @F.udf("string", useArrow=True)
    def without(text, lines):
        gone = set(() if lines is None else lines)
        return text and "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)

    cut = F.col("_lines").isNotNull()
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version"))
    joined = docs.join(repeats, same, "left")
    text = F.when(cut, without(F.when(cut, F.col("text")), "_lines")).otherwise(F.col("text"))
    changed = {"text": text, "dropped_lines": F.coalesce(F.size("_lines"), F.lit(0))}
    result = joined.withColumns(changed).where(~cut | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        n_chars = F.when(cut, F.length("text")).otherwise(F.col("n_chars"))
        result = result.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return result.select(*[c for c in docs.columns if c != "dropped_lines"], "dropped_lines")


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated lines."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
