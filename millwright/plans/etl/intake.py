"""Intake of the plant's raw text feeds: type every column and report what does not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millwright.operators.cleaning import parse_text
from millwright.sources.csv import read_raw_csv, write_processed_csv
from millwright.sources.tables import FEEDS, Contract

REPORT = "table_name string, column_name string, rows_read bigint, missing_values bigint, unparsed_values bigint"


def take_in_feed(raw: DataFrame, contract: Contract, path: str) -> list[tuple]:
    """Write ``raw`` with the declared types to ``path``; returns its report rows.

    The rows are counted while they are written, so the text is read once.
    Numbers, dates and timestamps that do not parse become NULL, and text
    stays as it is. Declared columns that the feed lacks are left out.
    """
    declared = [c for c in contract.columns if c.name in raw.columns]
    parsed = [c for c in declared if c.type != "string"]
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(parsed):
        empty = F.coalesce(F.col(c.name), F.lit("")) == ""
        unparsed = ~empty & parse_text(c.name, c.type).isNull()
        counts += [F.count_if(empty).alias(f"missing{i}"), F.count_if(unparsed).alias(f"unparsed{i}")]
    seen = Observation()
    typed = raw.observe(seen, *counts).select(
        *[F.col(c.name) if c.type == "string" else parse_text(c.name, c.type).alias(c.name) for c in declared]
    )
    write_processed_csv(typed, path)
    found = seen.get
    return [
        (contract.name, c.name, found["rows"], found[f"missing{i}"], found[f"unparsed{i}"])
        for i, c in enumerate(parsed)
    ]


def ingest_csv_feeds(spark: SparkSession, feed_dir: str, out_dir: str) -> DataFrame:
    """Take in ``<feed_dir>/<table>.csv`` of every plant table and write the typed tables.

    The typed tables go to ``<out_dir>/<table>`` as CSV with a header.
    Returns, for each number, date and timestamp column, the rows read, the
    empty fields and the fields whose text is no value of its type.
    """
    rows = []
    for name, contract in FEEDS.items():
        raw = read_raw_csv(spark, f"{feed_dir}/{name}.csv", contract, null_tokens=())
        rows += take_in_feed(raw, contract, f"{out_dir}/{name}")
    return spark.createDataFrame(rows, REPORT)
