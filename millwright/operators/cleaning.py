"""Cleaning: type coercion, fills, and removal of repeated rows.

The order is fixed: coerce numbers, flags and dates, fill the declared
constants and medians, fill whatever else is missing, then keep one row per
key, the first in input order. Input order is captured at the scan
(``read_table(..., with_input_order=True)``), so the surviving row does not
depend on how Spark partitions the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.operators.quantiles import exact_quantiles
from millwright.session import ensure_checkpoint_dir
from millwright.sources.tables import INPUT_FILE, INPUT_ROW, Contract, spark_type

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
TEXT_FILLER = "Unknown"

#: Repeated keys up to this number are broadcast (some 100 bytes each) instead of shuffling the rows.
BROADCAST_KEYS = 2_000_000

# Text that pandas-style readers take for a missing value.
NULL_TOKENS = ("", "None", "NA", "N/A", "NULL", "null", "NaN", "nan", "n/a", "<NA>", "#N/A")


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC)


def null_tokens_to_null(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Turn the usual missing-value tokens of text feeds into NULL (string columns)."""
    cols = {
        f.name: F.when(F.trim(F.col(f.name)).isin(*tokens), F.lit(None)).otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(cols) if cols else df


def parse_text(column: str, type_: str) -> Column:
    """Text column parsed to a declared numeric or temporal type; NULL when it does not parse or fit.

    Numbers go through a wide decimal first, so ``'1.0'`` is a valid integer;
    dates and timestamps accept ISO text.
    """
    if type_ in ("date", "timestamp_ntz"):
        return F.expr(f"try_cast(`{column}` AS {type_})")
    wide = F.expr(f"try_cast(`{column}` AS decimal(38,10))")
    if isinstance(spark_type(type_), (T.IntegerType, T.LongType)):
        wide = F.when(wide == F.floor(wide), wide)
    return wide.try_cast(type_)


def coerce_numeric(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Cast text to the declared numeric types; unparseable values become NULL."""
    out = {
        name: parse_text(name, type_)
        for name, type_ in columns.items()
        if isinstance(df.schema[name].dataType, T.StringType)
    }
    return df.withColumns(out) if out else df


def coerce_flag(df: DataFrame, columns) -> DataFrame:
    """Numeric cast, NULL to 0 and truncate to int; ``true``/``false`` map to 1/0."""
    out = {}
    for name in columns:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, T.StringType):
            lowered = F.lower(F.trim(c))
            c = (
                F.when(lowered == "true", F.lit(1.0))
                .when(lowered == "false", F.lit(0.0))
                .otherwise(F.expr(f"try_cast(`{name}` AS double)"))
            )
        out[name] = F.coalesce(c.cast("double"), F.lit(0.0)).cast("int")
    return df.withColumns(out) if out else df


def coerce_dates(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Cast ISO text to dates or zone-free timestamps; unparseable values become NULL."""
    out = {
        name: parse_text(name, type_)
        for name, type_ in columns.items()
        if isinstance(df.schema[name].dataType, T.StringType)
    }
    return df.withColumns(out) if out else df


def fill_constants(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """``coalesce`` each column with its constant."""
    cols = {name: F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType)) for name, value in fills.items()}
    return df.withColumns(cols) if cols else df


def column_medians(df: DataFrame, columns) -> dict[str, float]:
    """Exact median of each column's non-null values (0 when all are NULL).

    The mean of the two middle values for an even count; see
    ``quantiles.exact_quantiles`` for how it stays distributed.
    """
    found = exact_quantiles(df, columns, [0.5])
    return {c: (found[c][0] if found[c][0] is not None else 0.0) for c in columns}


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once."""
    return df.dropDuplicates()


def fill_median(df: DataFrame, columns, medians: dict[str, float] | None = None) -> DataFrame:
    """Fill NULLs with the column median; the filled columns become doubles."""
    medians = medians if medians is not None else column_medians(df, columns)
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c]))) for c in columns}
    return df.withColumns(cols) if cols else df


def fill_remaining(df: DataFrame, keep=(), skip=()) -> DataFrame:
    """Any other NULL number becomes 0 and any NULL string ``Unknown``; dates stay NULL."""
    cols: dict[str, Column] = {}
    for f in df.schema.fields:
        if f.name in keep or f.name in skip or f.name.startswith("_"):
            continue
        if _is_numeric(f.dataType):
            cols[f.name] = F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            cols[f.name] = F.coalesce(F.col(f.name), F.lit(TEXT_FILLER))
    return df.withColumns(cols) if cols else df


def repeated_keys(df: DataFrame, key) -> tuple[DataFrame, Column]:
    """Key values held by more than one row, and the condition that a row of ``df`` holds one.

    Only the keys are shuffled to find them. The result is stored in the
    checkpoint folder, so this runs a job. Up to ``BROADCAST_KEYS`` values are
    broadcast to whatever joins them, so rows need not be shuffled to be looked up.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = counts.where("_rows > 1").select(*[F.col(c).alias(f"_repeated_{c}") for c in key]).checkpoint()
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    return repeated, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_repeated_{c}")) for c in key])


def drop_key_duplicates(df: DataFrame, key, order: list[str]) -> DataFrame:
    """Keep the first row of each key in the given order (exact repeats included).

    Only the keys are counted for all rows. Rows whose key is their own pass
    through; just the others are compared. They are grouped with ``min_by``,
    which combines map-side, so a key that holds a large share of the rows
    never has to be gathered into one task.
    """
    others = [c for c in df.columns if c not in key]
    repeated, same = repeated_keys(df, key)
    first = (
        df.join(repeated, same, "left_semi")
        .groupBy(*key)
        .agg(F.min_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_first"))
    )
    return df.join(repeated, same, "left_anti").unionByName(
        first.select(*key, *[F.col(f"_first.{c}").alias(c) for c in others])
    )


def clean_table(
    df: DataFrame,
    contract: Contract,
    *,
    keep_null=(),
    medians: dict[str, float] | None = None,
) -> DataFrame:
    """Clean one table by its contract; returns the contract's columns, one row per key.

    ``df`` must carry ``_input_file``/``_input_row`` (see ``read_table``).
    ``keep_null`` lists columns to leave NULL instead of filling them.
    """
    declared = {c.name: c.type for c in contract.columns if c.name in df.columns}
    numeric = {n: t for n, t in declared.items() if t not in ("string", "date", "timestamp_ntz") and n not in contract.flags}
    dates = {n: t for n, t in declared.items() if t in ("date", "timestamp_ntz")}
    step = coerce_numeric(df, numeric)
    step = coerce_flag(step, [f for f in contract.flags if f in df.columns])
    step = coerce_dates(step, dates)
    consts = {c: 0 for c in contract.zero_fill if c not in keep_null}
    consts.update({c: v for c, v in contract.text_fill.items() if c not in keep_null})
    step = fill_constants(step, {c: v for c, v in consts.items() if c in step.columns})
    med_cols = [c for c in contract.median_fill if c in step.columns and c not in keep_null]
    step = fill_median(step, med_cols, medians)
    step = fill_remaining(step, keep=keep_null)
    deduped = drop_key_duplicates(step, list(contract.key), [INPUT_FILE, INPUT_ROW])
    return deduped.select(*[c for c in contract.column_names if c in deduped.columns])


def cleaning_report(name: str, df: DataFrame, key: str | None = None) -> DataFrame:
    """Counts of what cleaning changes in one table.

    Rows ``(table_name, column_name, issue, rows)`` with rows > 0: NULLs per
    column that cleaning fills, exact repeats (column ``*``) and rows that
    repeat the first column's value after exact repeats are gone. Identical
    rows share that value, so only rows with a repeated one are grouped.
    """
    columns = df.columns
    key = key or columns[0]
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)])
    repeated, same = repeated_keys(df, [key])
    grouped = df.join(repeated, same, "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    # countDistinct skips NULL keys; a NULL key still forms one group.
    distinct_keys = F.countDistinct(key) + F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))
    repeats = grouped.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("_exact_repeats"),
        (F.count(F.lit(1)) - distinct_keys).alias("_key_repeats"),
    )
    stats = nulls.crossJoin(repeats)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit("null_filled").alias("issue"), F.col(f"n_{i}").cast("long").alias("rows"))
        for i, c in enumerate(columns)
    ] + [
        F.struct(
            F.lit("*").alias("column_name"),
            F.lit("exact_duplicate").alias("issue"),
            F.col("_exact_repeats").cast("long").alias("rows"),
        ),
        F.struct(
            F.lit(key).alias("column_name"),
            F.lit("key_duplicate").alias("issue"),
            F.col("_key_repeats").cast("long").alias("rows"),
        ),
    ]
    exploded = stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return exploded.filter(F.col("rows") > 0).select(
        F.lit(name).alias("table_name"), "column_name", "issue", "rows"
    )


def coercion_report(name: str, df: DataFrame, contract: Contract) -> DataFrame:
    """Text values that cleaning cannot parse into their declared type.

    Rows ``(table_name, column_name, issue, rows)`` with issue
    ``failed_number`` or ``failed_date`` and rows > 0, for string columns the
    contract declares numeric or temporal; typed input has none.
    """
    checks = [
        (c.name, "failed_date" if c.type in ("date", "timestamp_ntz") else "failed_number", c.type)
        for c in contract.columns
        if c.name in df.columns
        and isinstance(df.schema[c.name].dataType, T.StringType)
        and c.type != "string"
        and c.name not in contract.flags
    ]
    if not checks:
        schema = "table_name string, column_name string, issue string, rows bigint"
        return df.sparkSession.createDataFrame([], schema)
    counts = df.agg(
        *[
            F.sum((F.col(column).isNotNull() & parse_text(column, type_).isNull()).cast("long")).alias(f"f{i}")
            for i, (column, _, type_) in enumerate(checks)
        ]
    )
    entries = [
        F.struct(F.lit(column).alias("column_name"), F.lit(issue).alias("issue"), F.col(f"f{i}").alias("rows"))
        for i, (column, issue, _) in enumerate(checks)
    ]
    return (
        counts.select(F.explode(F.array(*entries)).alias("e"))
        .select(F.lit(name).alias("table_name"), "e.column_name", "e.issue", F.col("e.rows").cast("long").alias("rows"))
        .filter(F.col("rows") > 0)
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
