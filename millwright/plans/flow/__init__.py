"""How work flows through the plant: open orders, shipped batches, scrap and activity."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.operators.ranking import asc, rank_rows
from millwright.plans.flow.activity import distinct_in_span, summarise_days
from millwright.session import run_dir
from millwright.sources.tables import PlantTables, table_path

#: Deviations by which a group's share of bad logs must exceed the plant's, and the share of
#: scrapped units that makes a log bad.
CERTAINTY, BAD_SCRAP = 3.0, 0.05


def open_orders_peak(production_orders: DataFrame) -> DataFrame:
    """Stretches of days with an equal number of open orders per item, and its peaks.

    An order is open from its scheduled start to its scheduled end. Starts and
    ends are summed per item and day first, so what is left to sweep has at
    most one row for each day and item.
    """
    orders = production_orders.where(
        ~F.col("status").eqNullSafe("Cancelled")
        & (F.col("scheduled_start_date") <= F.col("scheduled_end_date"))
    ).dropDuplicates(["production_order_id"])
    changes = F.array(
        F.struct(F.col("scheduled_start_date").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("scheduled_end_date", 1).alias("day"), F.lit(-1).alias("change")),
    )
    daily = (
        orders.select("item_id", F.inline(changes))
        .groupBy("item_id", "day")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
    by_day = Window.partitionBy("item_id").orderBy("day")
    return (
        daily.withColumn("open_orders", F.sum("change").over(by_day))
        .withColumn("to_date", F.date_sub(F.lead("day").over(by_day), 1))
        .withColumn("peak", F.max("open_orders").over(Window.partitionBy("item_id")))
        .where("open_orders > 0")
        .select(
            "item_id",
            F.col("day").alias("from_date"),
            "to_date",
            "open_orders",
            (F.col("open_orders") == F.col("peak")).alias("is_peak"),
        )
    )


def _units(table: DataFrame, key: str, units: str, date: str) -> DataFrame:
    """Rows of one table, repeats once, with the units that they supply or take."""
    return (
        table.dropDuplicates([key])
        .where(F.col(units) > 0)
        .select("production_order_id", F.col(date).alias("date"), F.col(key).alias("id"), F.col(units).alias("units"))
    )


def shipment_batches(shipments: DataFrame, production_logs: DataFrame) -> DataFrame:
    """Which logs supplied each shipment of the same production order, first in, first out.

    Logs and shipments both lie on a line of units: each takes up its quantity
    after those before it. A shipment comes from the logs that lie opposite.
    Both lines are cut wherever a log or shipment begins or a line ends, and
    each piece belongs to the last log and the last shipment that began. So the
    work grows with the rows, not with pairs of them, and an order with very
    many rows is spread over several tasks. ``production_log_id`` is null for
    units that no log supplied.
    """
    taking = _units(
        shipments.where(~F.col("status").eqNullSafe("Cancelled")), "shipment_id", "shipped_quantity", "shipment_date"
    )
    giving = _units(production_logs, "production_log_id", "units_produced", "log_date")
    lines = rank_rows(
        taking.withColumn("ships", F.lit(True)).union(giving.withColumn("ships", F.lit(False))),
        [asc("date"), asc("id")],
        partition_by=["production_order_id", "ships"],
        running_sum={"upto": "units"},
    )
    begins = lines.select("production_order_id", "ships", (F.col("upto") - F.col("units")).alias("at"), "id")
    ends = lines.groupBy("production_order_id", "ships").agg(
        F.max("upto").alias("at"), F.lit(None).cast("long").alias("id")
    )
    cuts = begins.union(ends)
    began = F.struct("at", "id")
    pieces = rank_rows(
        cuts.withColumns({"shipment": F.when(F.col("ships"), began), "log": F.when(~F.col("ships"), began)}),
        [asc("at")],
        partition_by=["production_order_id"],
        lag={"since": "at"},
        earlier_max={"shipment": "shipment", "log": "log"},
    )
    return pieces.where("shipment.id is not null and at > since").select(
        F.col("shipment.id").alias("shipment_id"),
        F.col("log.id").alias("production_log_id"),
        "production_order_id",
        (F.col("at") - F.col("since")).cast("decimal(24,3)").alias("quantity"),
    )


def scrap_hot_spots(
    production_logs: DataFrame, production_orders: DataFrame, operators: DataFrame
) -> DataFrame:
    """Machines, shifts, items and mixes of them that scrap too much too often for chance.

    A log is bad if a twentieth of its units or more are scrap. A group is
    listed if its share of bad logs exceeds the plant's even at the lower end
    of the Wilson interval at three deviations. Logs are counted per machine,
    shift and item before the mixes are formed.
    """
    made, scrapped = (F.coalesce(c, F.lit(0)) for c in ("units_produced", "units_scrapped"))
    bad = (made + scrapped > 0) & (scrapped >= (made + scrapped) * F.lit(BAD_SCRAP).cast("decimal(4,2)"))
    logs = production_logs.dropDuplicates(["production_log_id"]).select(
        "machine_id", "production_order_id", "operator_id", bad.cast("int").alias("bad")
    )
    items = production_orders.select("production_order_id", "item_id").dropDuplicates(["production_order_id"])
    counts = (
        logs.join(items, "production_order_id")
        .join(operators.select("operator_id", "shift"), "operator_id")
        .groupBy("machine_id", "shift", "item_id")
        .agg(F.count("*").alias("logs"), F.sum("bad").alias("bad_logs"))
    )
    columns = ("machine_id", "shift", "item_id")
    mixes = [list(mix) for size in (1, 2, 3) for mix in combinations(columns, size)]
    left_out = {sum(4 >> i for i, c in enumerate(columns) if c not in mix): "+".join(mix) for mix in mixes}
    mix = F.create_map(*[F.lit(part) for pair in left_out.items() for part in pair])
    groups = counts.groupingSets([[F.col(c) for c in mix] for mix in mixes], *columns).agg(
        mix[F.grouping_id().cast("int")].alias("mix"), F.sum("logs").alias("logs"), F.sum("bad_logs").alias("bad_logs")
    )
    share = counts.agg(F.sum("bad_logs") / F.sum("logs")).scalar()
    n, p, z = F.col("logs"), F.col("bad_logs") / F.col("logs"), CERTAINTY
    lower = (p + z * z / 2 / n - z * F.sqrt(p * (1 - p) / n + z * z / 4 / (n * n))) / (1 + z * z / n)
    return groups.select("mix", *columns, "logs", "bad_logs", lower.alias("lower_bound")).where(
        F.col("lower_bound") > share
    )


def daily_activity_sketches(production_logs: DataFrame, path: str, days: int = 30) -> DataFrame:
    """Distinct machines, operators and orders at work in the ``days`` up to each day with logs.

    Writes the daily summaries to ``path`` and answers from them alone.
    """
    summarise_days(production_logs).write.parquet(path)
    return distinct_in_span(production_logs.sparkSession.read.parquet(path), days)


def run_open_orders_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_orders_peak(PlantTables(spark, data_dir).production_orders)


def run_shipment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    return shipment_batches(t.shipments, t.production_logs)


def run_scrap_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    t = PlantTables(spark, data_dir)
    operators = spark.read.parquet(table_path(data_dir, "operators"))
    return scrap_hot_spots(t.production_logs, t.production_orders, operators)


def run_daily_activity_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "daily-activity")
    return daily_activity_sketches(PlantTables(spark, data_dir).production_logs, path)
