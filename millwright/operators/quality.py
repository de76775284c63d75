"""Table contracts enforced as Spark jobs.

Parquet enforces nothing, so the rules the plant declares for its serving
tables (required columns, keys, references, allowed values, row rules,
string lengths, type bounds, defaults and delete actions) are checked and
applied here, each as one pass over a table or an anti/semi join.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright.operators.ranking import Key, rank_rows
from millwright.sources.tables import CONTRACTS, Contract, spark_type

VIOLATION_COLUMNS = ["table_name", "rule", "row_key", "rows"]
KEYS_PER_TASK = 1_000_000


def _key_text(columns) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])


def row_rules(df: DataFrame, contract: Contract, kinds=("not_null", "type_bounds", "rules")) -> dict[str, Column]:
    """Rule name -> predicate that is true when the row breaks the rule.

    ``kinds`` picks required columns (``not_null``), string lengths and
    type bounds (``type_bounds``) and allowed values plus row rules
    (``rules``). A rule whose predicate evaluates to NULL passes, as a CHECK
    constraint does.
    """
    present = set(df.columns)
    broken: dict[str, Column] = {}
    for c in contract.columns:
        if c.name not in present:
            continue
        col = F.col(c.name)
        if "not_null" in kinds and c.required:
            broken[f"not_null:{c.name}"] = col.isNull()
        if "type_bounds" in kinds:
            if c.max_length is not None:
                broken[f"max_length:{c.name}"] = F.coalesce(F.length(col) > c.max_length, F.lit(False))
            target = spark_type(c.type)
            if df.schema[c.name].dataType != target and not isinstance(target, T.StringType):
                broken[f"type:{c.name}"] = col.isNotNull() & F.expr(f"try_cast(`{c.name}` AS {c.type})").isNull()
    if "rules" in kinds:
        for name, values in contract.allowed.items():
            if name in present:
                broken[f"allowed:{name}"] = F.coalesce(~F.col(name).isin(*values), F.lit(False))
        for name, predicate in contract.rules.items():
            needed = [c for c in contract.column_names if c in predicate]
            if all(c in present for c in needed):
                broken[f"rule:{name}"] = ~F.coalesce(F.expr(predicate), F.lit(True))
    return broken


def check_rows(df: DataFrame, contract: Contract, kinds=("not_null", "type_bounds", "rules")) -> DataFrame:
    """One violation row per broken row rule, keyed by the table key; one pass over ``df``."""
    rules = row_rules(df, contract, kinds)
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key string, rows bigint")
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda x: x.isNotNull()
    )
    return (
        df.select(_key_text(contract.key).alias("row_key"), F.explode(failed).alias("rule"))
        .select(F.lit(contract.name).alias("table_name"), "rule", "row_key", F.lit(1).cast("long").alias("rows"))
    )


def check_not_null(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows with a NULL in a required column."""
    return check_rows(df, contract, ("not_null",))


def check_rules(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows with an off-list enumeration value or a broken row rule (ranges, date order)."""
    return check_rows(df, contract, ("rules",))


def check_type_bounds(df: DataFrame, contract: Contract) -> DataFrame:
    """Rows whose strings are longer than declared or whose values do not fit the declared type."""
    return check_rows(df, contract, ("type_bounds",))


def check_unique(df: DataFrame, contract: Contract) -> DataFrame | None:
    """Key values held by more than one row (NULLs collide), with their row count.

    Each key is counted on its own, in its own types: a task then holds a few
    numbers per value, and only repeated values are turned into text. Larger
    tables get more tasks, so that each holds about ``KEYS_PER_TASK`` values.
    """
    keys = [cols for cols in (contract.key, *contract.unique) if all(c in df.columns for c in cols)]
    if not keys:
        return None
    tasks = df.count() // KEYS_PER_TASK + 1
    found = [
        df.select(*cols)
        .repartition(tasks, *cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(
            F.lit(contract.name).alias("table_name"),
            F.lit(f"unique:{','.join(cols)}").alias("rule"),
            _key_text(cols).alias("row_key"),
            "rows",
        )
        for cols in keys
    ]
    return reduce(lambda a, b: a.unionByName(b), found)


def _lookup_keys(keys: DataFrame) -> DataFrame:
    """The distinct ``keys`` of a parent table, ready for a join that looks references up.

    Tasks hold the keys of large parents as hash tables of about
    ``KEYS_PER_TASK`` keys, and read the rows that refer to them one by one
    instead of sorting them.
    """
    rows = keys.count()
    if rows <= KEYS_PER_TASK:
        return keys.distinct()
    return keys.repartition(rows // KEYS_PER_TASK + 1, *keys.columns).distinct().hint("shuffle_hash")


def check_foreign_keys(df: DataFrame, contract: Contract, parents: dict[str, DataFrame]) -> DataFrame | None:
    """Rows whose non-NULL reference finds no parent row.

    One pass over the table looks up all its references; Spark broadcasts the
    keys of small parents.
    """
    refs = [r for r in contract.references if r.parent in parents and all(c in df.columns for c in r.columns)]
    if not refs:
        return None
    rows, broken = df, []
    for i, ref in enumerate(refs):
        names = [f"_parent{i}_{j}" for j in range(len(ref.columns))]
        keys = parents[ref.parent].select(*[F.col(p).alias(n) for p, n in zip(ref.parent_columns, names)])
        found = reduce(lambda a, b: a & b, [F.col(c) == F.col(n) for c, n in zip(ref.columns, names)])
        rows = rows.join(_lookup_keys(keys), found, "left")
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ref.columns])
        rule = F.lit(f"reference:{','.join(ref.columns)}->{ref.parent}")
        broken.append(F.when(present & F.col(names[0]).isNull(), rule))
    return rows.select(
        F.lit(contract.name).alias("table_name"),
        F.explode(F.array_compact(F.array(*broken))).alias("rule"),
        _key_text(contract.key).alias("row_key"),
        F.lit(1).cast("long").alias("rows"),
    )


def check_table(df: DataFrame, contract: Contract, parents: dict[str, DataFrame]) -> DataFrame:
    """All violations of one table: rows, keys and references."""
    parts = [check_rows(df, contract), check_unique(df, contract), check_foreign_keys(df, contract, parents)]
    return reduce(lambda a, b: a.unionByName(b), [p for p in parts if p is not None])


def audit_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every given table against its contract."""
    frames = [check_table(df, CONTRACTS[name], tables) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_summary(violations: DataFrame) -> DataFrame:
    """Violating rows per table and rule, largest first."""
    return (
        violations.groupBy("table_name", "rule")
        .agg(F.sum("rows").cast("long").alias("violating_rows"), F.count(F.lit(1)).alias("violations"))
        .orderBy(F.col("violating_rows").desc(), "table_name", "rule")
    )


def conform_to_schema(df: DataFrame, contract: Contract) -> DataFrame:
    """Only the declared columns, in declared order and types; NaN becomes NULL.

    Raises if the frame shares no column with the contract.
    """
    shared = [c for c in contract.column_names if c in df.columns]
    if not shared:
        raise ValueError(f"{contract.name}: no declared column in {df.columns}")
    cols = []
    for name in shared:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.cast(contract.column(name).type).alias(name))
    return df.select(*cols)


def apply_defaults(df: DataFrame, contract: Contract, now: dt.datetime | None = None) -> DataFrame:
    """Add the declared columns a feed lacks, with their defaults, and computed columns.

    Defaults only fill *absent* columns; NULLs in present columns stay.
    ``now`` is the load time used by ``created_at``-style defaults.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    conformed = conform_to_schema(df, contract)
    cols = []
    for c in contract.columns:
        if c.name in contract.computed:
            value = F.expr(contract.computed[c.name])
        elif c.name in conformed.columns:
            value = F.col(c.name)
        elif c.default == "now":
            value = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
        elif c.default is not None:
            value = F.lit(c.default)
        elif c.required:
            raise ValueError(f"{contract.name}: required column {c.name} is missing and has no default")
        else:
            value = F.lit(None)
        cols.append(value.cast(c.type).alias(c.name))
    return conformed.select(*cols)


def assign_surrogate_keys(
    df: DataFrame, order_by: list[str], key: str = "new_id", start: int = 1
) -> DataFrame:
    """Number rows ``start..`` without gaps in the given order (NULLs first).

    Rows equal in every ordering column get consecutive numbers in any
    order. Numbering runs across the cluster (see ``rank_rows``).
    """
    ranked = rank_rows(df, [Key(c, False, False) for c in order_by], row_number="_n")
    return ranked.select((F.col("_n") + (start - 1)).cast("long").alias(key), *df.columns)


def _children(table: str):
    for child in CONTRACTS.values():
        for ref in child.references:
            if ref.parent == table:
                yield child, ref


def _referencing(child: DataFrame, ref, parent_keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``child`` that refer to ``parent_keys``, or with ``left_anti`` those that don't."""
    keys = parent_keys.select(*[F.col(p).alias(c) for c, p in zip(ref.columns, ref.parent_columns)])
    return child.join(keys, list(ref.columns), how).select(child.columns)


def _lost_keys(gone: DataFrame, left: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Keys of deleted rows that no surviving row holds."""
    return gone.select(*key).distinct().join(left.select(*key), list(key), "left_anti")


def _blocked(tables: dict[str, DataFrame], table: str, keys: DataFrame) -> DataFrame:
    """Keys of ``table`` whose delete a blocking reference refuses (transitively via cascades)."""
    contract = CONTRACTS[table]
    frames = []
    for child, ref in _children(table):
        if child.name not in tables:
            continue
        hits = _referencing(tables[child.name], ref, keys)
        if ref.on_delete == "block":
            frames.append(hits.select(*[F.col(c).alias(p) for c, p in zip(ref.columns, ref.parent_columns)]))
        elif ref.on_delete == "cascade" and any(_children(child.name)):
            left = _referencing(tables[child.name], ref, keys, "left_anti")
            deeper = _blocked(tables, child.name, _lost_keys(hits, left, child.key))
            if deeper is not None:
                stuck = hits.join(deeper, list(child.key), "left_semi")
                frames.append(stuck.select(*[F.col(c).alias(p) for c, p in zip(ref.columns, ref.parent_columns)]))
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b), frames).select(*contract.key).distinct()


def delete_with_references(
    tables: dict[str, DataFrame], table: str, keys: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows of ``table`` whose key is in ``keys`` and apply the reference actions.

    Children that cascade lose the rows that refer to a deleted key, and what
    refers to those in turn, unless another row still holds the same key.
    References declared ``set_null`` become NULL, and a key that a blocking
    reference still points to (directly or through a cascade) is refused and
    stays. Returns the new tables and a summary ``(table_name, action, rows)``.
    """
    contract = CONTRACTS[table]
    targets = tables[table].join(keys.select(*contract.key).distinct(), list(contract.key), "left_semi")
    target_keys = targets.select(*contract.key).distinct()
    blocked = _blocked(tables, table, target_keys)
    deleted_keys = target_keys if blocked is None else target_keys.join(blocked, list(contract.key), "left_anti")

    out = dict(tables)
    summary = []
    spark = tables[table].sparkSession

    def count_frame(name: str, action: str, frame: DataFrame) -> DataFrame:
        return frame.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(action).alias("action"), F.col("rows").cast("long")
        )

    def follow(name: str, lost: DataFrame) -> None:
        """Apply what references declare for keys of ``name`` that no row holds any more."""
        for child, ref in _children(name):
            if child.name not in out:
                continue
            before = out[child.name]
            hits = _referencing(before, ref, lost)
            if ref.on_delete == "cascade":
                summary.append(count_frame(child.name, "cascade_deleted", hits))
                out[child.name] = _referencing(before, ref, lost, "left_anti")
                follow(child.name, _lost_keys(hits, out[child.name], child.key))
            elif ref.on_delete == "set_null":
                summary.append(count_frame(child.name, "set_null", hits))
                parent_keys = lost.select(
                    *[F.col(p).alias(c) for c, p in zip(ref.columns, ref.parent_columns)]
                ).withColumn("_hit", F.lit(True))
                joined = before.join(parent_keys, list(ref.columns), "left")
                cols = [
                    F.when(F.col("_hit"), F.lit(None).cast(before.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                    if c in ref.columns
                    else F.col(c)
                    for c in before.columns
                ]
                out[child.name] = joined.select(*cols)

    summary.append(count_frame(table, "deleted", tables[table].join(deleted_keys, list(contract.key), "left_semi")))
    out[table] = tables[table].join(deleted_keys, list(contract.key), "left_anti")
    follow(table, deleted_keys)
    if blocked is not None:
        summary.append(count_frame(table, "blocked", tables[table].join(blocked, list(contract.key), "left_semi")))
    else:
        summary.append(spark.createDataFrame([(table, "blocked", 0)], "table_name string, action string, rows bigint"))
    return out, reduce(lambda a, b: a.unionByName(b), summary)
