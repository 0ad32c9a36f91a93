"""Goods to recommend to each buyer, learned from past orders.

The model factorises the table of buyers and goods (alternating least squares on implicit feedback), so buyers with
similar orders are shown what the others bought. Goods are numbered by popularity, and the list of the
most popular ones fills up what the model leaves open, mostly for buyers of very many goods.

Each buyer's last order is held out. The share of buyers to whom their held-out goods are recommended is reported
beside the share that the ten most popular goods would reach.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.sequence import global_positions
from tidewater.plans.orders import current_orders_of
from tidewater.session import checkpoint_dir, work_dir

log = logging.getLogger(__name__)

# What the model proposes per buyer, before goods already bought are taken out.
PROPOSALS = 40


def split_last_order(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training orders, held-out orders): of each buyer with two or more orders the one with the greatest id
    (then order_sn) is held out."""
    last = (orders.groupBy("buy_tel").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("id", "order_sn", "goods_id")).alias("last"))
            .where("n > 1").select("buy_tel", "last.order_sn", "last.goods_id"))
    return orders.join(last.select("order_sn"), "order_sn", "left_anti"), last


def purchases(training: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(bought, buyers, goods): number of orders per (user, item), and the numbers that stand for buyers and goods.
    Goods are numbered from 1 by their number of buyers, falling, then by goods_id."""
    pairs = training.groupBy("buy_tel", "goods_id").agg(F.count(F.lit(1)).alias("orders")).checkpoint()
    buyers = global_positions(pairs.groupBy("buy_tel").agg(F.count(F.lit(1)).alias("goods")), ["buy_tel"], "user")
    goods = global_positions(pairs.groupBy("goods_id").agg(F.count(F.lit(1)).alias("buyers")),
                             [F.desc("buyers"), "goods_id"], "item")
    bought = (pairs.join(buyers, "buy_tel").join(goods, "goods_id")
              .select(F.col("user").cast("int"), F.col("item").cast("int"), "orders").checkpoint())
    return bought, buyers, goods


def train(bought: DataFrame, path: str, rank: int = 16, regularization: float = 1.0, seed: int = 1) -> ALSModel:
    """Fit the model on (user, item, orders), save it under ``path`` and return it as saved."""
    model = ALS(userCol="user", itemCol="item", ratingCol="orders", implicitPrefs=True, alpha=1.0, rank=rank,
                regParam=regularization, maxIter=8, seed=seed).fit(bought)
    model.write().save(path)
    return ALSModel.load(path)


def recommend(model: ALSModel, bought: DataFrame, buyers: DataFrame, goods: DataFrame, k: int = 10) -> DataFrame:
    """(user, rank, item): for each buyer the k best goods that they haven't bought, best first.

    A good's score is the share of all buyers who bought it plus the buyer's own preference by the model. Besides the
    model's proposals every buyer is offered as many popular goods as they have bought, and k more, so at
    least k new ones are left where there are so many.
    """
    total = buyers.count()
    proposed = (model.recommendForAllUsers(PROPOSALS).select("user", F.inline("recommendations"))
                .select("user", "item", "rating"))
    popular = (buyers.crossJoin(F.broadcast(goods.agg(F.count(F.lit(1)).alias("all"))))  # one row
               .select(F.col("user").cast("int"), F.explode(F.sequence(F.lit(1), F.least(F.col("goods") + k, "all"))).alias("item"))
               .select("user", F.col("item").cast("int"), F.lit(0.0).cast("float").alias("rating")))
    new = (proposed.union(popular).join(bought, ["user", "item"], "left_anti")
           .groupBy("user", "item").agg(F.max("rating").alias("rating")))
    score = F.col("rating") + F.col("buyers") / total
    best = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (new.join(goods.select(F.col("item").cast("int"), "buyers"), "item").select("user", "item", score.alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user", "rank", "item"))


def held_out_shares(last: DataFrame, recommended: DataFrame, bought: DataFrame, k: int = 10) -> dict[str, float | int]:
    """Among buyers whose held-out goods (user, item) are new to them: their number, the share to whom they were
    recommended, and the share that the k most popular new goods of each buyer would have reached."""
    new = last.join(bought, ["user", "item"], "left_anti")
    # Goods are numbered by popularity, so a good's place among the new ones is its number less those bought before it.
    earlier = (new.join(bought.select("user", F.col("item").alias("other")), "user").where("other < item")
               .groupBy("user").agg(F.count(F.lit(1)).alias("earlier")))
    hits = recommended.select("user", "item", F.lit(True).alias("hit"))
    row = (new.join(earlier, "user", "left").join(hits, ["user", "item"], "left")
           .agg(F.count(F.lit(1)), F.count_if("hit"), F.count_if(F.col("item") - F.coalesce("earlier", F.lit(0)) <= k)).first())
    return {"buyers": row[0], "recommended": row[1] / max(1, row[0]), "most popular": row[2] / max(1, row[0])}


def goods_recommendations(current: DataFrame, model_path: str) -> tuple[DataFrame, dict[str, float | int]]:
    """(buy_tel, rank, goods_id) from current orders (buy_tel, id, order_sn, goods_id), and the ``held_out_shares``.
    Orders without a phone are left out."""
    checkpoint_dir(current.sparkSession)
    orders = current.where(F.col("buy_tel") != "").select("buy_tel", "id", "order_sn", "goods_id").checkpoint()
    if orders.isEmpty():
        return orders.select("buy_tel", F.lit(1).alias("rank"), "goods_id"), {"buyers": 0, "recommended": 0.0, "most popular": 0.0}
    training, last = split_last_order(orders)
    bought, buyers, goods = purchases(training)
    found = recommend(train(bought, model_path), bought, buyers, goods).checkpoint()
    numbered = (last.join(buyers, "buy_tel").join(goods, "goods_id", "left")
                .select(F.col("user").cast("int"), F.col("item").cast("int")))
    shares = held_out_shares(numbered, found, bought)
    return found.join(buyers, "user").join(goods, "item").select("buy_tel", "rank", "goods_id"), shares


def goods_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the current orders, save the model, log both held-out shares and return the recommendations."""
    path = os.path.join(work_dir(spark, "goods_recommendations"), "model")
    found, shares = goods_recommendations(current_orders_of(spark, data_dir, ["buy_tel", "id", "goods_id"]), path)
    log.info("goods recommendations, held-out shares: %s", shares)
    return found
