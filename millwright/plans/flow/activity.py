"""Daily summaries of who and what was at work, to count distinct ids over any days.

Distinct counts of single days can't be added up. So each day keeps a sketch
of its ids instead, a few kilobytes however many logs it has. Sketches of
several days unite into the sketch of all of them, and later logs of a day
unite with what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Name of each count and the column whose distinct values it estimates.
COUNTED = {"machines": "machine_id", "operators": "operator_id", "production_orders": "production_order_id"}
#: 2^14 registers: estimates are off by 0.8 % on average, and by 5 % practically never.
REGISTERS_LOG2 = 14


def summarise_days(production_logs: DataFrame) -> DataFrame:
    """One row per ``log_date`` with a sketch for each count."""
    return production_logs.groupBy("log_date").agg(
        *[F.hll_sketch_agg(column, F.lit(REGISTERS_LOG2)).alias(name) for name, column in COUNTED.items()]
    )


def united(*summaries: DataFrame) -> DataFrame:
    """Summaries of several loads as one; days that occur in more than one are combined."""
    rows = summaries[0]
    for more in summaries[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("log_date").agg(*[F.hll_union_agg(name).alias(name) for name in COUNTED])


def distinct_in_span(summaries: DataFrame, days: int) -> DataFrame:
    """Estimated distinct ids in the ``days`` up to and including each summarised day.

    The window runs in one task, over one row for each day of the calendar.
    """
    number = F.datediff("log_date", F.lit("1970-01-01").cast("date"))
    span = Window.orderBy(number).rangeBetween(1 - days, 0)
    return summaries.select(
        "log_date",
        *[F.hll_sketch_estimate(F.hll_union_agg(name).over(span)).cast("double").alias(name) for name in COUNTED],
    )
