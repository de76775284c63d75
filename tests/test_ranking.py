"""The distributed ranking equals Spark's single-window functions, whatever the partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from millwright.operators.ranking import asc, desc, rank_rows

ROWS = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3, None]), st.one_of(st.none(), st.integers(-3, 3))),
    min_size=0,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_matches_plain_windows(spark, rows, parts):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g int, v int").repartition(parts)
    ranked = rank_rows(
        df,
        [desc("v"), asc("id")],
        partition_by=["g"],
        row_number="rn",
        rank="rk",
        dense_rank="dr",
        ntile=("nt", 3),
        lag={"prev": "id"},
        running_sum={"run": "v"},
        earlier_max={"top": "id"},
        count="n",
    )
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("id"))
    expected = df.select(
        "id",
        F.row_number().over(w).cast("long").alias("rn"),
        F.rank().over(w).alias("rk"),
        F.dense_rank().over(w).alias("dr"),
        F.ntile(3).over(w).alias("nt"),
        F.lag("id").over(w).alias("prev"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.max("id").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("top"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"),
    )
    got = ranked.select(*expected.columns)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_global_ntile_over_many_partitions(spark):
    df = spark.range(0, 1000, numPartitions=8).withColumn("v", (F.col("id") * 7919) % 101)
    ranked = rank_rows(df, [asc("v"), asc("id")], ntile=("q", 4), row_number="rn")
    counts = {r.q: r["count"] for r in ranked.groupBy("q").count().collect()}
    assert counts == {1: 250, 2: 250, 3: 250, 4: 250}
    assert ranked.agg(F.min("rn"), F.max("rn"), F.countDistinct("rn")).first() == (1, 1000, 1000)
