"""The order mart, one row per current order with its product and payments, and the audit of the references it uses."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.orders import current_orders, current_orders_of
from tidewater.plans.payments import current_payments, valid_payments
from tidewater.session import checkpoint_dir, work_dir
from tidewater.sources.delimited import read_table, read_text_lines
from tidewater.sources.ingest import Ingested
from tidewater.sources.orders import parse_orders
from tidewater.sources.payments import parse_payments

log = logging.getLogger(__name__)

MART_FIELDS = ["state", "goods_id", "actual_amount", "ctime"]


def _frozen_payments(payments: DataFrame) -> DataFrame:
    """The payment fields that references need, stored so that each join can split a payment of very many orders."""
    checkpoint_dir(payments.sparkSession)
    return payments.select(F.col("id").alias("payment"), F.col("order_id").alias("paid_order"),
                           F.col("type").alias("payment_type")).checkpoint()


def order_mart(orders: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders with the name and price of their product, the number of current payments for them, and the type of
    the payment that they name."""
    known = _frozen_payments(payments)
    counts = known.groupBy(F.col("paid_order").alias("order_sn")).agg(F.count(F.lit(1)).alias("payments"))
    goods = products.select(F.col("id").alias("goods_id"), F.col("name").alias("product_name"), F.col("price").alias("list_price"))
    return (orders.join(counts, "order_sn", "left")
            .join(known.where("payment != ''"), F.col("pay_id") == F.col("payment"), "left")
            .join(goods, "goods_id", "left")
            .select("order_sn", "state", "goods_id", "product_name", "list_price", "actual_amount", "ctime",
                    F.coalesce("payments", F.lit(0)).alias("payments"), "payment_type"))


def _ingested(parsed: Ingested, path: str, name: str) -> DataFrame:
    """Valid rows of a parse, read back after accepted and quarantined lines were written to ``path``."""
    log.info("%s: %s", name, parsed.write(path, name=name))
    return parsed.read(path)[0]


def order_mart_from_files(spark: SparkSession, order_dir: str, payment_dir: str, products: DataFrame) -> DataFrame:
    """Build the mart from folders of order and payment text files; fails if one doesn't exist.

    Files arrive in the order of their paths, lines in the order in which they stand. A byte-order mark at the start of a file
    is dropped by the reader. Invalid lines are written to a quarantine table beside the accepted ones. The mart is written,
    and returned as written.
    """
    order_lines, payment_lines = read_text_lines(spark, order_dir), read_text_lines(spark, payment_dir)
    root = work_dir(spark, "order_mart")
    orders = current_orders(_ingested(parse_orders(order_lines), os.path.join(root, "orders"), "mart_orders"),
                            [*MART_FIELDS, "pay_id"])
    payments = current_payments(_ingested(parse_payments(payment_lines), os.path.join(root, "payments"), "mart_payments"))
    order_mart(orders, payments, products).write.parquet(os.path.join(root, "mart"))
    return spark.read.parquet(os.path.join(root, "mart"))


def order_reference_audit(orders: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """One row per broken reference of a current order: a product or payment that doesn't exist, or a payment that belongs
    to another order."""
    no_payment = F.lit(None).cast("string").alias("payment_order_id")
    lost = (orders.join(products.select(F.col("id").alias("goods_id")), "goods_id", "left_anti")
            .select("order_sn", F.lit("unknown_product").alias("problem"), F.col("goods_id").cast("string").alias("reference"),
                    no_payment))
    problem = F.when(F.col("payment").isNull(), "unknown_payment").when(F.col("paid_order") != F.col("order_sn"), "other_payment")
    unpaid = (orders.where("pay_id != ''").join(_frozen_payments(payments), F.col("pay_id") == F.col("payment"), "left")
              .select("order_sn", problem.alias("problem"), F.col("pay_id").alias("reference"),
                      F.col("paid_order").alias("payment_order_id")).where("problem IS NOT NULL"))
    return lost.unionByName(unpaid)


def order_reference_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_reference_audit(current_orders_of(spark, data_dir, ["goods_id", "pay_id"]),
                                 current_payments(valid_payments(spark, data_dir)), read_table(spark, data_dir, "products"))
