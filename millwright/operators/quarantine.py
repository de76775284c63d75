"""Split raw tables into rows fit to publish and quarantined ones, with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.quality import row_rules
from millwright.sources.tables import INPUT_FILE, INPUT_ROW, Contract

ACCEPTED, REPEATED, INVALID, ORPHANED = "accepted", "repeated", "invalid", "orphaned"


def judge_rows(df: DataFrame, contract: Contract, accepted: dict[str, DataFrame]) -> DataFrame:
    """``df`` with a ``verdict`` for each row: the first of these that applies.

    ``repeated``: an earlier row in input order has the same first column.
    ``invalid``: a required, allowed-value, length or row rule is broken.
    ``orphaned``: a reference finds no row in the ``accepted`` parents.
    ``accepted``: all others. Rows whose first column is NULL repeat nothing.

    ``df`` carries its input order (see ``read_table``), which is dropped.
    """
    key = df.columns[0]
    position = F.struct(INPUT_FILE, INPUT_ROW)
    repeats = (
        df.groupBy(key)
        .agg(F.count("*").alias("_copies"), F.min(position).alias("_first"))
        .where("_copies > 1")
        .select(key, "_first")
    )
    broken = reduce(lambda a, b: a | b, row_rules(df, contract).values())
    verdict = F.when(F.col("_first") != position, REPEATED).when(broken, INVALID)
    judged = df.join(repeats, key, "left")
    for i, ref in enumerate(contract.references):
        (column,), (parent_column,) = ref.columns, ref.parent_columns
        # Accepted rows have distinct keys, so the join adds no rows.
        parents = accepted[ref.parent].select(F.col(parent_column).alias(column), F.lit(True).alias(f"_found{i}"))
        judged = judged.join(parents, column, "left")
        verdict = verdict.when(F.col(column).isNotNull() & F.col(f"_found{i}").isNull(), ORPHANED)
    visible = [c for c in df.columns if c not in (INPUT_FILE, INPUT_ROW)]
    return judged.select(*visible, verdict.otherwise(ACCEPTED).alias("verdict"))


def quarantine_tables(tables: dict[str, DataFrame], contracts: dict[str, Contract], target: str) -> DataFrame:
    """Judge the rows of every table, parents first, and write them by verdict.

    ``<target>/<table>/verdict=accepted`` holds the rows fit to publish, the
    folders beside it the others. A row whose parent is quarantined is an
    orphan too. Returns the rows per table and verdict.
    """
    accepted: dict[str, DataFrame] = {}
    counts = []
    for name, contract in contracts.items():
        judged = judge_rows(tables[name], contract, accepted)
        judged.write.partitionBy("verdict").parquet(f"{target}/{name}")
        written = judged.sparkSession.read.schema(judged.schema).parquet(f"{target}/{name}")
        accepted[name] = written.where(F.col("verdict") == ACCEPTED).drop("verdict")
        counts.append(
            written.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("rows_read"),
                *[F.count_if(F.col("verdict") == v).alias(f"{v}_rows") for v in (REPEATED, INVALID, ORPHANED, ACCEPTED)],
            )
        )
    return reduce(DataFrame.unionByName, counts)
