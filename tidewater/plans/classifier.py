"""Abnormal-order classifier: learn ``is_err`` from the other order fields with Spark ML.

Examples are the current orders (one row per order number). Orders whose number ends in 0 or 1
are held out; the model trains on the rest, is saved, and scores the held-out orders. The area
under the ROC curve on the held-out orders is logged and returned with the model path.

Features are the amount fields, a few ratios and flags derived from them, text lengths, missing
delivery steps and categorical fields hashed into a fixed number of categories, however many values they have. Training is distributed (a random forest whose
trees grow together, level by level); nothing is collected to the driver except the model and the
evaluation metric.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.orders import current_orders_of
from tidewater.session import work_dir

log = logging.getLogger(__name__)

AMOUNT_FIELDS = [
    "goods_total_amount", "shop_discount", "platform_discount", "express_amount",
    "installation_fee", "home_delivery_fee", "delivery_installation_fee", "actual_amount",
]
COUNT_FIELDS = ["goods_count", "is_free", "after_sales_state", "is_offline_store"]
CATEGORY_FIELDS = ["state", "express_type", "express_name", "pay_type", "province"]
CATEGORIES = 256
TIME_FIELDS = ["confirm_time", "agreed_delivery_time", "actual_delivery_time",
               "confirm_receipt_time"]

# The order fields the features are computed from; only these go through the current-order merge.
SOURCE_FIELDS = [*AMOUNT_FIELDS, *COUNT_FIELDS, *CATEGORY_FIELDS, *TIME_FIELDS,
                 "goods_total_amount", "shop_discount", "actual_amount", "buy_msg",
                 "merchant_remark", "remark", "buy_tel", "consignee_tel", "is_err"]


def is_held_out(order_sn: str = "order_sn") -> F.Column:
    """Held-out orders: order numbers ending in 0 or 1."""
    return F.col(order_sn).rlike("[01]\\z")


def order_features(orders: DataFrame) -> DataFrame:
    """Numeric feature columns (prefixed ``f_``) plus order_sn, the label and hashed categories
    (prefixed ``i_``)."""
    total = F.col("goods_total_amount")
    cols = [F.col(c).cast("double").alias(f"f_{c}") for c in AMOUNT_FIELDS + COUNT_FIELDS]
    cols += [
        (F.col("shop_discount") / F.when(total != 0, total)).alias("f_shop_discount_share"),
        (F.col("actual_amount") - total).alias("f_amount_gap"),
        F.log1p(F.greatest(F.col("actual_amount"), F.lit(0.0))).alias("f_log_amount"),
        F.length("buy_msg").cast("double").alias("f_buy_msg_len"),
        F.length("merchant_remark").cast("double").alias("f_remark_len"),
        F.length("remark").cast("double").alias("f_order_remark_len"),
        (F.col("buy_tel") != F.col("consignee_tel")).cast("double").alias("f_other_consignee"),
    ]
    cols += [(F.col(c) == "").cast("double").alias(f"f_no_{c}") for c in TIME_FIELDS]
    nominal = {"ml_attr": {"type": "nominal", "num_vals": CATEGORIES}}
    hashed = [F.pmod(F.xxhash64(c), F.lit(CATEGORIES)).cast("double").alias(f"i_{c}", metadata=nominal)
              for c in CATEGORY_FIELDS]
    return (orders.select("order_sn", F.col("is_err").cast("double").alias("label"), *CATEGORY_FIELDS, *cols)
            .fillna(0.0).select("*", *hashed).drop(*CATEGORY_FIELDS))


def build_pipeline(feature_cols: list[str], seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=feature_cols + [f"i_{c}" for c in CATEGORY_FIELDS],
                                outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=120,
                                    maxDepth=7, minInstancesPerNode=5, maxBins=CATEGORIES,
                                    featureSubsetStrategy="sqrt", seed=seed)
    return Pipeline(stages=[assembler, forest])


def train_and_score(orders: DataFrame, model_path: str) -> tuple[DataFrame, float | None]:
    """Train on non-held-out current orders, save the model, score the held-out ones.

    Returns (order_sn, score) for the held-out orders and their ROC AUC (None when the held-out
    orders hold a single class)."""
    # Freeze the features once: every pipeline stage makes its own pass over them.
    data = order_features(orders).checkpoint(eager=True)
    feature_cols = [c for c in data.columns if c.startswith("f_")]
    train = data.where(~is_held_out())
    test = data.where(is_held_out())
    model = build_pipeline(feature_cols).fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(test).select(
        "order_sn", "label", vector_to_array("probability")[1].alias("score"))
    scored = scored.checkpoint(eager=True)
    classes = scored.agg(F.count_distinct("label")).collect()[0][0]
    auc = None
    if classes == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                            metricName="areaUnderROC").evaluate(scored)
    log.info("abnormal order classifier: held-out AUC %s", auc)
    return scored.select("order_sn", "score"), auc


def abnormal_order_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model_path = os.path.join(work_dir(spark, "abnormal_orders"), "model")
    scores, _ = train_and_score(current_orders_of(spark, data_dir, SOURCE_FIELDS), model_path)
    return scores
