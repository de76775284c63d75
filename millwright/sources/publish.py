"""Publishing curated tables to serving tables.

Each serving table is a folder of immutable versions. A load writes a new
version next to the old ones (staging) and then commits it by creating an
empty marker file whose name holds the version's (the switch); readers use the newest
committed version. A load that stops before its marker leaves the table as
it was, so a restarted run loads it again without duplicates, and tables
already committed are skipped unless the run reloads. Tables load parents
first, every table is conformed and validated before anything is written
(the run records a per-table, per-rule count of contract violations; rows are
still published in full), and each run records its per-table counts in an
audit folder.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.quality import apply_defaults, audit_summary, audit_tables
from millwright.sources import storage
from millwright.sources.tables import CONTRACTS, LOAD_ORDER

_MARKER = "_current-"
AUDIT_SCHEMA = "table_name string, rows_inserted bigint, rows_after bigint"


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a serving table, if any."""
    markers = storage.list_names(spark, table_dir, _MARKER)
    return f"{table_dir}/{markers[-1].removeprefix(_MARKER)}" if markers else None


def read_serving_table(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    version = current_version(spark, f"{target}/{name}")
    return spark.read.parquet(version) if version else None


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: str,
    *,
    reload: bool = False,
    now: dt.datetime | None = None,
    validate_rows: bool = True,
) -> DataFrame:
    """Publish ``tables`` under ``target``; returns rows inserted and after, per table and in total."""
    unknown = sorted(set(tables) - set(CONTRACTS))
    if unknown:
        raise ValueError(f"no contract for tables {unknown}")
    # Validate everything first: conforming resolves every plan and raises on
    # missing required columns or impossible casts before any write.
    conformed = {name: apply_defaults(tables[name], CONTRACTS[name], now) for name in LOAD_ORDER if name in tables}
    for df in conformed.values():
        _ = df.schema
    run = f"{target}/_audit/run-{_stamp()}"
    if validate_rows:
        violations = audit_summary(audit_tables(conformed))
        violations.coalesce(1).write.mode("errorifexists").parquet(f"{run}/violations")

    rows = []
    for name in LOAD_ORDER:
        if name not in conformed:
            continue
        table_dir = f"{target}/{name}"
        current = current_version(spark, table_dir)
        if current is not None and not reload:
            existing = spark.read.parquet(current).count()
            if existing > 0:
                rows.append((name, 0, existing))
                continue
        version = f"v-{_stamp()}"
        conformed[name].write.mode("errorifexists").parquet(f"{table_dir}/{version}")
        written = spark.read.parquet(f"{table_dir}/{version}").count()
        storage.create_marker(spark, f"{table_dir}/{_MARKER}{version}")
        rows.append((name, written, written))

    audit = spark.createDataFrame(rows, AUDIT_SCHEMA)
    audit.coalesce(1).write.mode("errorifexists").parquet(f"{run}/loads")
    total = audit.agg(
        F.lit("TOTAL").alias("table_name"),
        F.sum("rows_inserted").cast("long").alias("rows_inserted"),
        F.sum("rows_after").cast("long").alias("rows_after"),
    )
    return audit.unionByName(total)


def load_audit(spark: SparkSession, target: str) -> DataFrame:
    """Rows inserted and rows after, per run and table, of every publish into ``target``."""
    runs = storage.list_names(spark, f"{target}/_audit", "run-")
    if not runs:
        return spark.createDataFrame([], f"run string, {AUDIT_SCHEMA}")
    frames = [
        spark.read.parquet(f"{target}/_audit/{run}/loads").select(F.lit(run).alias("run"), "*")
        for run in runs
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.orderBy("run", "table_name")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append rows to a database table in batches; each partition commits on its own."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties or {})
