"""Exact, linearly interpolated percentiles that stay distributed.

A sketch of each column tells between which two values a percentile must lie.
Only the values in between are counted and ranked; of all others, it only
matters how many lie below. If a sketch was off, the whole column is ranked,
so the result is always exact.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.operators.ranking import asc, rank_rows

#: Ranks given by a sketch are off by one in this many rows at most.
SKETCH_ACCURACY = 2_000


def exact_quantiles(df: DataFrame, columns, qs) -> dict[str, list]:
    """Interpolated quantiles ``qs`` (position q(n-1)) of each column's non-NULL values.

    A column without values has None for each quantile.
    """
    columns, qs = list(columns), list(qs)
    if not columns:
        return {}
    values = [F.col(c).cast("double") for c in columns]
    slack = 2 / SKETCH_ACCURACY
    near = [max(0.0, q - slack) for q in qs] + [min(1.0, q + slack) for q in qs]
    sizes = df.agg(
        *[F.count(v).alias(f"n{i}") for i, v in enumerate(values)],
        *[F.percentile_approx(v, near, SKETCH_ACCURACY).alias(f"near{i}") for i, v in enumerate(values)],
    ).first()
    wanted = {}
    for i in range(len(columns)):
        n = sizes[f"n{i}"]
        for j, q in enumerate(qs if n else ()):
            low = int(math.floor(q * (n - 1)))
            ends = sizes[f"near{i}"]
            wanted[i, j] = {low + 1, min(low + 2, n)}, ends[j], ends[j + len(qs)]
    at = _values_at(df, values, wanted)
    missed = {key: (positions, None, None) for key, (positions, *_) in wanted.items() if len(at[key]) < len(positions)}
    at |= _values_at(df, values, missed)

    def quantile(i: int, j: int) -> float | None:
        if not sizes[f"n{i}"]:
            return None
        h = qs[j] * (sizes[f"n{i}"] - 1)
        low = int(math.floor(h))
        a = at[i, j][low + 1]
        return a + (h - low) * (at[i, j].get(low + 2, a) - a)

    return {c: [quantile(i, j) for j in range(len(qs))] for i, c in enumerate(columns)}


def _values_at(df: DataFrame, values: list, wanted: dict) -> dict[tuple, dict[int, float]]:
    """For each entry of ``wanted``, the values at those of its positions that lie in its range.

    An entry has a column number first in its key, and holds positions from 1
    and the smallest and largest value to look at; None stands for no limit.
    """
    if not wanted:
        return {}
    keys = list(wanted)
    limits = []
    for place, key in enumerate(keys):
        value, (_, least, most) = values[key[0]], wanted[key]
        below = F.lit(0) if least is None else F.count_if(value < least)
        limits += [below.alias(f"b{place}"), F.count_if(value <= most if most is not None else value.isNotNull())]
    counted = df.agg(*limits).first()
    before = counted[::2]
    found: dict[tuple, dict[int, float]] = {key: {} for key in keys}
    inside = {}
    for place, key in enumerate(keys):
        value, (positions, least, most) = values[key[0]], wanted[key]
        if least is not None and least == most:
            found[key] = {p: least for p in positions if before[place] < p <= counted[2 * place + 1]}
        else:
            inside[place] = value.isNotNull() if least is None else value.between(least, most)
    if not inside:
        return found
    looked_at = [
        F.when(fits, F.struct(F.lit(place).alias("place"), values[keys[place][0]].alias("value")))
        for place, fits in inside.items()
    ]
    counts = (
        df.where(reduce(lambda a, b: a | b, inside.values()))
        .select(F.inline(F.array_compact(F.array(*looked_at))))
        .groupBy("place", "value")
        .count()
    )
    ranked = rank_rows(counts, [asc("value")], partition_by=["place"], running_sum={"upto": "count"})
    positions = F.array(*[F.array(*[F.lit(p - before[i]) for p in sorted(wanted[key][0])]) for i, key in enumerate(keys)])
    holds = F.exists(positions[F.col("place")], lambda p: (F.col("upto") >= p) & (F.col("upto") - F.col("count") < p))
    for row in ranked.where(holds).collect():
        key = keys[row["place"]]
        for position in wanted[key][0]:
            if row["upto"] - row["count"] < position - before[row["place"]] <= row["upto"]:
                found[key][position] = row["value"]
    return found
