"""Small aggregation helpers shared by the report plans."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def count_when(condition: Column) -> Column:
    """Rows meeting ``condition``; NULL over no rows, like a conditional SUM."""
    return F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))).cast("long")


def whole() -> Window:
    """A window over the whole (already aggregated, small) result."""
    return Window.partitionBy()


def priority_order(column: str = "priority") -> Column:
    c = F.col(column)
    return (
        F.when(c == "Critical", 1)
        .when(c == "High", 2)
        .when(c == "Medium", 3)
        .when(c == "Low", 4)
        .otherwise(5)
    )


def reference_sql(package: str, name: str) -> str:
    """Text of the reference SQL file ``<name>.sql`` beside a report module."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
