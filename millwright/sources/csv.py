"""Text feeds: headed CSV files per table, read as text and typed by contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.operators.cleaning import NULL_TOKENS, null_tokens_to_null
from millwright.sources.tables import INPUT_FILE, INPUT_ROW, Contract


def read_raw_csv(
    spark: SparkSession,
    path: str,
    contract: Contract,
    null_tokens=NULL_TOKENS,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a headed CSV table as text, with its input order recorded.

    Every column is read as a string (no inference), the usual missing-value
    tokens become NULL, and ``clean_table`` does the typing. A missing or
    empty table is an error. ``line_breaks`` tells whether values may hold
    them, by default where the contract declares free text: without them,
    Spark splits large files over many tasks.
    """
    if line_breaks is None:
        line_breaks = bool(contract.free_text)
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if not raw.columns:
        raise ValueError(f"{path}: empty table")
    missing = [c for c in contract.column_names if c not in raw.columns and c not in contract.computed]
    if len(missing) == len(contract.column_names):
        raise ValueError(f"{path}: none of the declared columns of {contract.name}")
    # Rows are in order within a block, and blocks within a file.
    block = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
    ordered = raw.select(
        "*",
        F.concat_ws("#", F.col("_metadata.file_path"), block).alias(INPUT_FILE),
        F.monotonically_increasing_id().alias(INPUT_ROW),
    )
    return null_tokens_to_null(ordered, null_tokens)


def write_processed_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (no index column); the folder must not exist yet.

    Timestamps keep their microseconds.
    """
    as_text = (T.TimestampType, T.TimestampNTZType)
    visible = [
        F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, as_text) else F.col(f.name)
        for f in df.schema.fields
        if not f.name.startswith("_")
    ]
    (
        df.select(*visible)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
