"""Cumulative-sum control charts over sensor readings of any length.

A chart adds up how far readings lie above the usual level plus an allowance,
and starts again at 0 whenever the sum falls below. That looks like a loop over
all readings of a machine, but the sum is also the running total minus its
lowest value so far. So readings are cut into slices of time that are charted
in parallel. Each slice needs only two numbers from those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.session import ensure_checkpoint_dir

#: The sum that tells a drift from chance, in standard deviations.
SIGNAL = 5
_CHART = ["machine_id", "direction"]


def usual_levels(values: DataFrame) -> DataFrame:
    """``mean`` and ``spread`` (sample deviation) of ``value`` per machine, whole numbers.

    Sums are exact; machines whose spread is null or rounds to 0 are left out.
    """
    total, squares = F.sum("value"), F.sum(F.col("value").cast("decimal(19,0)") * F.col("value"))
    sums = values.groupBy("machine_id").agg(
        F.count("*").cast("decimal(12,0)").alias("n"),
        total.cast("decimal(19,0)").alias("total"),
        squares.cast("decimal(26,0)").alias("squares"),
    )
    n, total = F.col("n"), F.col("total")
    variance = (n * F.col("squares") - total * total).cast("double") / (n * (n - 1)).cast("double")
    return sums.where("n > 1").select(
        "machine_id",
        F.round(total / n).cast("long").alias("mean"),
        F.round(F.sqrt(variance)).cast("long").alias("spread"),
    ).where("spread > 0")


def drifts(readings: DataFrame, measure: str) -> DataFrame:
    """Stretches in which the chart of a machine stays above 0 and passes ``SIGNAL`` deviations.

    ``readings`` has ``machine_id``, ``reading_ts``, ``reading_id`` and the
    ``measure`` with up to three decimals; null values are skipped, repeated
    readings count each time. The allowance is half a deviation. All sums are
    whole numbers of half thousandths, hence exact.
    """
    values = readings.where(F.col(measure).isNotNull()).select(
        "machine_id", "reading_ts", "reading_id", (F.col(measure) * 1000).cast("long").alias("value")
    )
    above = 2 * (F.col("value") - F.col("mean"))
    ensure_checkpoint_dir(readings.sparkSession)
    # The checkpoint keeps every reading in its slice, whatever is computed again later.
    sliced = (
        values.join(usual_levels(values), "machine_id")
        .repartitionByRange("machine_id", "reading_ts", "reading_id", "value")
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    steps = F.array(
        F.struct(F.lit("up").alias("direction"), (above - F.col("spread")).alias("step")),
        F.struct(F.lit("down").alias("direction"), (-above - F.col("spread")).alias("step")),
    )
    in_order = Window.partitionBy("slice", *_CHART).orderBy("reading_ts", "reading_id", "value")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Equal readings have no order of their own, so the first one taken is kept for all later sums.
    by_place = Window.partitionBy("slice", *_CHART).orderBy("place")
    until_here = by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    charted = (
        sliced.select("*", F.inline(steps))
        .withColumns({"place": F.row_number().over(in_order), "total": F.sum("step").over(so_far)})
        .withColumn("lowest", F.min("total").over(until_here))
    )

    earlier = Window.partitionBy(*_CHART).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    starts = (
        charted.groupBy("slice", *_CHART)
        .agg(F.sum("step").alias("slice_total"), F.min("total").alias("slice_lowest"))
        .withColumn("total_before", F.coalesce(F.sum("slice_total").over(earlier), none))
        .withColumn("slice_lowest", F.col("total_before") + F.col("slice_lowest"))
        .withColumn("lowest_before", F.least(none, F.min("slice_lowest").over(earlier)))
        .drop("slice_total", "slice_lowest")
    )
    before = F.col("total_before")
    summed = (
        charted.join(starts, ["slice", *_CHART])
        .withColumn("sum", before + F.col("total") - F.least("lowest_before", before + F.col("lowest")))
        .withColumn("zeros", F.count(F.when(F.col("sum") == 0, 1)).over(until_here))
        .withColumn("ends_slice", F.lead("slice").over(by_place).isNull())
    )

    limit = 2 * SIGNAL * F.col("spread")
    begun = (F.col("zeros") == 0) & (before > F.col("lowest_before"))
    stretches = (
        summed.where("sum > 0")
        .groupBy("slice", *_CHART, "zeros", begun.alias("goes_on"))
        .agg(
            F.min("reading_ts").alias("started_at"),
            F.min(F.when(F.col("sum") > limit, F.col("reading_ts"))).alias("signalled_at"),
            F.max("reading_ts").alias("ended_at"),
            F.count("*").alias("readings"),
            F.max("sum").alias("largest"),
            F.max("ends_slice").alias("ends_slice"),
        )
        .where("signalled_at is not null or goes_on or ends_slice")
    )
    # Few stretches are left for each slice; those that go on from one slice to the next are one drift.
    in_turn = Window.partitionBy(*_CHART).orderBy("slice", "zeros")
    return (
        stretches.withColumn("drift", F.count(F.when(~F.col("goes_on"), 1)).over(in_turn))
        .groupBy(*_CHART, "drift")
        .agg(
            F.min("started_at").alias("started_at"),
            F.min("signalled_at").alias("signalled_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            (F.max("largest").cast("decimal(20,0)") / 2000).cast("decimal(24,4)").alias("largest_sum"),
        )
        .where("signalled_at is not null")
        .drop("drift")
    )
