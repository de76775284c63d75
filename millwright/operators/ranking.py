"""Exact ranking over many partitions.

A window without ``partitionBy`` moves every row into one task, and a window
partitioned by a hot key (one customer, one class label) does the same for
that key. ``rank_rows`` computes the same numbers as ``row_number``, ``rank``,
``dense_rank``, ``ntile`` and ``lag`` while spreading rows over range slices:

1. Range-partition on (partition keys, sort keys). Spark samples the keys,
   so a hot partition key is cut into several slices, and equal full keys
   always land in the same slice, which keeps ties together. The slice id is
   stored with the rows by a reliable checkpoint in the session's checkpoint
   folder, so every later branch sees the same slices and the range shuffle
   runs once, even if executors are lost.
2. Rank inside each (slice, partition key) group with an ordinary window.
3. Summarise each group (rows, distinct sort keys, last lag value) into a
   table with one row per group, and turn it into offsets with a window over
   the slices of each partition key.
4. Join the offsets back and add them. The summary has one row per slice
   for a global ranking, so adaptive execution broadcasts it.

The slice boundaries only affect balance, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.session import ensure_checkpoint_dir

_SLICE = "_rank_slice"


@dataclass(frozen=True)
class Key:
    """One sort key: column name, direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool | None = None  # default: Spark's (first ascending, last descending)

    def expr(self) -> Column:
        c = F.col(self.column)
        nulls_last = self.descending if self.nulls_last is None else self.nulls_last
        if self.descending:
            return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def asc(column: str, nulls_last: bool = False) -> Key:
    return Key(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Key:
    return Key(column, True, nulls_last)


def _keys(order_by) -> list[Key]:
    return [k if isinstance(k, Key) else Key(k) for k in order_by]


def ntile_of(row_number: Column, total: Column, tiles: int) -> Column:
    """Tile 1..k of row ``i`` among ``n`` rows, earlier tiles one row larger."""
    i, n = row_number.cast("long"), total.cast("long")
    q = F.call_function("div", n, F.lit(tiles).cast("long"))
    r = n - q * tiles
    big = r * (q + 1)
    first = F.ceil(i / (q + 1))
    rest = r + F.ceil((i - big) / q)
    return F.when(i <= big, first).otherwise(rest).cast("int")


def rank_rows(
    df: DataFrame,
    order_by,
    *,
    partition_by: tuple[str, ...] | list[str] = (),
    row_number: str | None = None,
    rank: str | None = None,
    dense_rank: str | None = None,
    ntile: tuple[str, int] | None = None,
    lag: dict[str, str] | None = None,
    count: str | None = None,
    running_sum: dict[str, str] | None = None,
    earlier_max: dict[str, str] | None = None,
) -> DataFrame:
    """Add exact ranking columns to ``df`` without single-task windows.

    ``order_by`` lists ``Key`` objects (or column names, ascending).
    ``row_number`` and ``ntile`` number rows that tie on every key in an
    arbitrary but consistent order, so add a tie-breaking key if the result
    must be reproducible. ``lag`` maps an output name to a column whose
    value on the previous row (same partition, sort order) it receives.
    ``count`` names a column holding the row count of the row's partition.
    ``running_sum`` maps an output name to a column summed (NULLs skipped)
    over the partition's rows up to and including this one. ``earlier_max``
    maps an output name to a column whose largest value (NULLs skipped) on
    the partition's rows before this one it receives.
    """
    keys = _keys(order_by)
    parts = list(partition_by)
    lag = lag or {}
    running_sum = running_sum or {}
    earlier_max = earlier_max or {}
    order_exprs = [k.expr() for k in keys]
    range_exprs = [F.col(p).asc_nulls_first() for p in parts] + order_exprs

    ensure_checkpoint_dir(df.sparkSession)
    sliced = (
        df.repartitionByRange(*range_exprs)
        .withColumn(_SLICE, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy(_SLICE, *parts).orderBy(*order_exprs)
    numbers: dict[str, Column] = {}
    if row_number or ntile or lag:
        numbers["_lrn"] = F.row_number().over(local_w)
    if rank:
        numbers["_lrank"] = F.rank().over(local_w)
    if dense_rank:
        numbers["_ldense"] = F.dense_rank().over(local_w)
    for out, src in lag.items():
        numbers[f"_llag_{out}"] = F.lag(src).over(local_w)
    for out, src in running_sum.items():
        so_far = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        numbers[f"_lsum_{out}"] = F.sum(src).over(so_far)
    for out, src in earlier_max.items():
        earlier_rows = local_w.rowsBetween(Window.unboundedPreceding, -1)
        numbers[f"_lmax_{out}"] = F.max(src).over(earlier_rows)
    local = sliced.withColumns(numbers) if numbers else sliced

    group_cols = [_SLICE, *parts]
    # Only the last lag value and the distinct keys of a slice need its ranked rows.
    summary = (local if lag or dense_rank else sliced).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        *([F.max("_ldense").alias("_nd")] if dense_rank else []),
        *[F.max_by(F.col(src), F.col("_lrn")).alias(f"_last_{out}") for out, src in lag.items()],
        *[F.sum(src).alias(f"_gsum_{out}") for out, src in running_sum.items()],
        *[F.max(src).alias(f"_gmax_{out}") for out, src in earlier_max.items()],
    )
    before = Window.partitionBy(*parts).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    prev_slice = Window.partitionBy(*parts).orderBy(_SLICE)
    offsets = summary.select(
        *[F.col(c).alias(f"_o{c}") for c in group_cols],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_rows"),
        *([F.coalesce(F.sum("_nd").over(before), F.lit(0)).alias("_off_dense")] if dense_rank else []),
        F.sum("_n").over(whole).alias("_total"),
        *[F.lag(f"_last_{out}").over(prev_slice).alias(f"_prev_{out}") for out in lag],
        *[F.sum(f"_gsum_{out}").over(before).alias(f"_osum_{out}") for out in running_sum],
        *[F.max(f"_gmax_{out}").over(before).alias(f"_omax_{out}") for out in earlier_max],
    )

    cond = reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_o{c}")) for c in group_cols]
    )
    joined = local.join(offsets, cond, "inner")

    out: dict[str, Column] = {}
    if row_number or ntile:
        rn = (F.col("_lrn") + F.col("_off_rows")).cast("long")
    if row_number:
        out[row_number] = rn
    if rank:
        out[rank] = (F.col("_lrank") + F.col("_off_rows")).cast("int")
    if dense_rank:
        out[dense_rank] = (F.col("_ldense") + F.col("_off_dense")).cast("int")
    if ntile:
        name, tiles = ntile
        out[name] = ntile_of(rn, F.col("_total"), tiles)
    if count:
        out[count] = F.col("_total").cast("long")
    for name in running_sum:
        local_sum, earlier = F.col(f"_lsum_{name}"), F.col(f"_osum_{name}")
        out[name] = F.when(local_sum.isNull() & earlier.isNull(), F.lit(None)).otherwise(
            F.coalesce(local_sum, F.lit(0)) + F.coalesce(earlier, F.lit(0))
        )
    for name in earlier_max:
        out[name] = F.greatest(f"_lmax_{name}", f"_omax_{name}")
    for name in lag:
        out[name] = F.when(F.col("_lrn") == 1, F.col(f"_prev_{name}")).otherwise(
            F.col(f"_llag_{name}")
        )
    helper = [c for c in joined.columns if c.startswith("_") and c not in df.columns]
    return joined.withColumns(out).drop(*helper)
