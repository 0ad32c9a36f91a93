"""Goods that the same buyers buy."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.orders import current_orders_of
from tidewater.session import checkpoint_dir


def goods_bought_together(current: DataFrame, min_share: str = "0.005") -> DataFrame:
    """Pairs of goods that at least ``min_share`` of all buyers bought both of, and their lift: how many times more
    often than if the goods were bought independently.

    A pair can't have more buyers than either of its goods, so goods below the share go first. There are at most
    1 / min_share times as many left as an average buyer has goods, which also bounds what any one buyer adds to
    the pairs.
    """
    checkpoint_dir(current.sparkSession)
    bought = current.where(F.col("buy_tel") != "").select("buy_tel", "goods_id").distinct().checkpoint()
    everyone = bought.select("buy_tel").distinct().count()
    enough = F.col("buyers") >= F.lit(Decimal(min_share)) * F.lit(everyone)  # exact in decimals
    frequent = bought.groupBy("goods_id").agg(F.count(F.lit(1)).alias("buyers")).where(enough).checkpoint()
    baskets = bought.join(frequent, "goods_id").select("buy_tel", "goods_id").checkpoint()
    first, second = (baskets.withColumnRenamed("goods_id", name) for name in ("goods_a", "goods_b"))
    pairs = (first.join(second, "buy_tel").where("goods_a < goods_b")
             .groupBy("goods_a", "goods_b").agg(F.count(F.lit(1)).alias("buyers")).where(enough))
    a, b = (frequent.select(F.col("goods_id").alias(f"goods_{n}"), F.col("buyers").alias(f"buyers_{n}")) for n in "ab")
    lift = F.col("buyers").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return pairs.join(a, "goods_a").join(b, "goods_b").select("goods_a", "goods_b", "buyers", lift.alias("lift"))


def goods_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return goods_bought_together(current_orders_of(spark, data_dir, ["buy_tel", "goods_id"]))
