"""Browsing sessions, and the last visit before each order, from the traffic log.

Both follow each phone through time. One phone may hold a large share of the log, so no step gathers a phone's rows:
the rows are sorted over all partitions by phone and time, each partition is read once in that order, and
what a partition needs to know of the rows before it is a single row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import clock_seconds
from tidewater.plans.orders import current_orders_of
from tidewater.plans.traffic import valid_traffic
from tidewater.session import checkpoint_dir

PAUSE_MILLIS = 30 * 60 * 1000


def _in_order(df: DataFrame, order: list[str]) -> tuple[DataFrame, Window]:
    """``df`` sorted over all partitions and frozen, and the window over the rows of one partition in that order."""
    checkpoint_dir(df.sparkSession)
    placed = df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"),
                                       F.monotonically_increasing_id().alias("_row"))
    return placed.checkpoint(), Window.partitionBy("_part").orderBy("_row")


def _last_before(value: Column | str) -> Column:
    """In a table with one row per partition: the last non-null value of all partitions before."""
    return F.last(value, ignorenulls=True).over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))


def traffic_sessions(visits: DataFrame, pause: int = PAUSE_MILLIS) -> DataFrame:
    """One row per session: the rows of one phone in a row of which none is more than ``pause`` milliseconds after the
    one before. Rows without a time are left out."""
    rows = visits.where("ts_millis IS NOT NULL").select("phone", "ts_millis", "host", "up_bytes", "down_bytes")
    rows, here = _in_order(rows, ["phone", "ts_millis"])
    row = F.struct("phone", "ts_millis")

    def follows(before: Column, phone: Column, time: Column) -> Column:
        return F.coalesce((before["phone"] == phone) & (time - before["ts_millis"] <= pause), F.lit(False))

    # Within a partition the first row always starts a session; the next step finds out whether it goes on from before.
    starts = F.when(~follows(F.lag(row).over(here), F.col("phone"), F.col("ts_millis")), F.col("ts_millis"))
    rows = rows.withColumn("_starts", starts).withColumn("start", F.last("_starts", ignorenulls=True).over(here))
    parts = rows.groupBy("_part").agg(F.min_by(row, "_row").alias("first"), F.max_by(row, "_row").alias("last"),
                                      F.max_by("start", "_row").alias("last_start"))
    parts = parts.withColumn("open", follows(F.lag("last").over(Window.orderBy("_part")), F.col("first.phone"),
                                             F.col("first.ts_millis")))
    # A partition that lies within one session hands on the start that it got itself.
    inside = F.col("open") & (F.col("last.phone") == F.col("first.phone")) & (F.col("last_start") == F.col("first.ts_millis"))
    opened = (parts.withColumn("true_start", _last_before(F.when(~inside, F.col("last_start")))).where("open")
              .select("_part", F.col("first.phone").alias("phone"), F.col("first.ts_millis").alias("start"), "true_start"))
    return (rows.join(F.broadcast(opened), ["_part", "phone", "start"], "left")  # at most one row per partition
            .groupBy("phone", F.coalesce("true_start", "start").alias("start_millis"))
            .agg(F.max("ts_millis").alias("end_millis"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("host").alias("hosts"), F.sum(F.col("up_bytes").cast("long")).alias("up_bytes"),
                 F.sum(F.col("down_bytes").cast("long")).alias("down_bytes")))


def traffic_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_sessions(valid_traffic(spark, data_dir))


def order_last_visit(current: DataFrame, visits: DataFrame) -> DataFrame:
    """Host, category and time of the last visit by the buyer's phone at or before each order's time.

    Orders and visits are merged into one sequence by phone and time, along which the last visit is carried. Orders
    without a real order time are left out; those without a phone or an earlier visit get nulls.
    """
    seen = visits.where("ts_millis IS NOT NULL").select(
        "phone", F.col("ts_millis").alias("time"), F.lit(0).alias("kind"), "file", "line",
        F.struct("phone", "host", "category", "ts_millis").alias("visit"))
    orders = (current.select(F.when(F.col("buy_tel") != "", F.col("buy_tel")).alias("phone"),
                             (clock_seconds("order_time") * 1000).alias("time"), F.lit(1).alias("kind"), "order_sn")
              .where("time IS NOT NULL"))
    # At the same time a visit comes before an order; of visits at the same time the last arrived comes last.
    rows, here = _in_order(seen.unionByName(orders, allowMissingColumns=True), ["phone", "time", "kind", "file", "line"])
    parts = rows.groupBy("_part").agg(F.max_by("visit", F.when(F.col("kind") == 0, F.col("_row"))).alias("visit"))
    earlier = parts.select("_part", _last_before("visit").alias("earlier"))  # one row per partition
    last = F.coalesce("within", "earlier")
    own = F.when(last["phone"] == F.col("phone"), last)
    return (rows.withColumn("within", F.last("visit", ignorenulls=True).over(here)).where("kind = 1")
            .join(F.broadcast(earlier), "_part").withColumn("last", own)
            .select("order_sn", "last.host", "last.category", F.col("last.ts_millis").alias("visit_millis")))


def order_last_visit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_last_visit(current_orders_of(spark, data_dir, ["buy_tel", "order_time"]), valid_traffic(spark, data_dir))
