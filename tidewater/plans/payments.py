"""Payment jobs and the order-payment joins.

A *valid payment* is a line that splits on ',' (limit 8) into exactly 8 fields; the *current
payments* are one row per payment id, the last arrived line. Both joins are inner equi-joins on
strings compared exactly; neither broadcasts a side by assumption, since payments grow with
orders. Adaptive execution turns a join into a broadcast when a side is measured small at run
time and splits skewed partitions otherwise.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import clock_seconds, day_of, has_datetime_shape
from tidewater.operators.aggregates import exact_sum
from tidewater.operators.components import bipartite_components
from tidewater.operators.latest import latest_by_key, merge_latest
from tidewater.plans.orders import current_orders, order_lines, valid_orders
from tidewater.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS
from tidewater.session import work_dir
from tidewater.sources.delimited import read_table, write_delimited
from tidewater.sources.ingest import read_ingested
from tidewater.sources.orders import parse_orders
from tidewater.sources.payments import parse_payments

log = logging.getLogger(__name__)

PAYMENT_TABLE = "payment_lines"
# Payment types that count as online payments for the order-number join, matched as prefixes.
ONLINE_PAYMENT_TYPES = ("WEIXIN", "ALIPAY")


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAYMENT_TABLE)


def valid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_payments(payment_lines(spark, data_dir)).valid


def current_payments(valid: DataFrame) -> DataFrame:
    """One row per payment id: the last arrived valid line (file, line and the 8 fields)."""
    return latest_by_key(valid, ["id"], ["file", "line"], ["file", "line", *PAYMENT_COLUMNS]) \
        .select("file", "line", *PAYMENT_COLUMNS)


def attached_payment(payments: DataFrame) -> list:
    """The payment's fields other than its id, renamed with a payment_ prefix."""
    return [payments[c].alias(f"payment_{c}") for c in PAYMENT_COLUMNS[1:]]


# ---------------------------------------------------------------------------------------------
# Ingest and merge


def payments_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payment lines; write accepted and quarantined lines in one pass; return accepted."""
    path = work_dir(spark, "payments")
    counts = parse_payments(payment_lines(spark, data_dir)).write(path, name="payments_ingest")
    log.info("payments ingest: %s", counts)
    valid, _ = read_ingested(spark, path, PAYMENT_COLUMNS)
    return valid


def upsert_payments(spark: SparkSession, lines: DataFrame, table_path: str | None,
                    out_path: str) -> None:
    """Merge a batch of payment lines into the payments table at ``table_path`` (None for an
    empty table), writing the merged table to ``out_path``. Merging is associative and
    idempotent, so re-running a batch after a stop changes nothing."""
    batch = current_payments(parse_payments(lines).valid)
    merged = batch if table_path is None else merge_latest(
        spark.read.parquet(table_path), batch, ["id"], ["file", "line"])
    merged.write.mode("errorifexists").parquet(out_path)


def payment_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "payment_upsert"), "payments")
    upsert_payments(spark, payment_lines(spark, data_dir), None, path)
    return spark.read.parquet(path).select(*PAYMENT_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Joins


def frequent_payment_ids(spark: SparkSession, data_dir: str) -> list[str]:
    """Payment ids named by a large share of the order lines, from a sample of one line in a hundred. At most 1,000 are
    returned, so any other id has less than a thousandth of the lines. Results don't depend on this list."""
    counts = (parse_orders(order_lines(spark, data_dir).sample(0.01, seed=1)).valid.where(F.col("pay_id") != "")
              .groupBy("pay_id").count().where(F.col("count") > 1000))
    return [r.pay_id for r in counts.orderBy(F.desc("count")).limit(1000).collect()]


def payment_lookup_join(orders: DataFrame, payments: DataFrame, frequent: Sequence[str] = ()) -> DataFrame:
    """Each valid order line with the current record of its payment, by pay_id = payment id.

    Identical output rows appear once. Order lines are shuffled a single time, by pay_id: copies of a line meet there, and
    so does its payment. The lines of ``frequent`` payment ids are spread over all partitions, each of which gets
    a copy of the payment.
    """
    parts = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")) if frequent else 1

    def spread(key: str, frequent_part: Column, part: Column) -> Column:
        return F.when(F.col(key).isin(list(frequent)), frequent_part).otherwise(part) if frequent else part

    part = spread("pay_id", F.pmod(F.xxhash64("id", "order_sn", "utime"), F.lit(parts)).cast("int"), F.lit(0))
    order_side = (orders.select(*ORDER_COLUMNS).where(F.col("pay_id") != "").withColumn("_part", part)
                  .repartition("pay_id", "_part").dropDuplicates())
    copies = spread("id", F.sequence(F.lit(0), F.lit(parts - 1)), F.array(F.lit(0)))
    current = current_payments(payments).where(F.col("id") != "").withColumn("_copy", F.explode(copies))
    joined = order_side.join(current, (order_side["pay_id"] == current["id"]) & (F.col("_part") == F.col("_copy")))
    return joined.select(*[order_side[c] for c in ORDER_COLUMNS], *attached_payment(current))


def payment_lookup_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = payment_lookup_join(valid_orders(spark, data_dir), valid_payments(spark, data_dir),
                                 frequent_payment_ids(spark, data_dir))
    return _write_joined(spark, joined, "payment_lookup_join")


def _write_joined(spark: SparkSession, joined: DataFrame, name: str) -> DataFrame:
    """Write joined rows as typed Parquet plus '##'-separated text, and return the typed rows."""
    root = work_dir(spark, name)
    table = os.path.join(root, "table")
    joined.write.parquet(table)
    back = spark.read.parquet(table)
    write_delimited(back, os.path.join(root, "text"), sep="##")
    return back


def eligible_payments(payments: DataFrame, types=ONLINE_PAYMENT_TYPES) -> DataFrame:
    """Valid payments whose type starts with one of ``types`` (case-sensitive, untrimmed)."""
    cond = F.lit(False)
    for t in types:
        cond = cond | F.col("type").startswith(t)
    return payments.where(cond)


def payment_order_join(orders: DataFrame, payments: DataFrame,
                       types=ONLINE_PAYMENT_TYPES) -> DataFrame:
    """Orders joined to their online payments by order_sn = payment order_id, one row per order.

    Per order_sn the order line with the greatest id (then last arrived) is kept; per order_id the
    eligible payment with the greatest payment id (then last arrived). Both reductions are
    aggregations with map-side combining; their outputs are hash-partitioned on the join key.
    """
    one_order = latest_by_key(orders, ["order_sn"], ["id", "file", "line"], ORDER_COLUMNS)
    one_payment = latest_by_key(eligible_payments(payments, types), ["order_id"],
                                ["id", "file", "line"], PAYMENT_COLUMNS)
    joined = one_order.join(one_payment, one_order["order_sn"] == one_payment["order_id"])
    return joined.select(*[one_order[c] for c in ORDER_COLUMNS], *attached_payment(one_payment))


def payment_order_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = payment_order_join(valid_orders(spark, data_dir), valid_payments(spark, data_dir))
    return _write_joined(spark, joined, "payment_order_join")


def order_payment_union(orders_parsed: DataFrame, payments_parsed: DataFrame) -> DataFrame:
    """Bag union of valid order and payment lines, tagged with source and order-number key."""
    o = orders_parsed.where(F.col("_valid")).select(
        F.lit("order").alias("source"), F.col("order_sn").alias("key"),
        F.col("value").alias("record"))
    p = payments_parsed.where(F.col("_valid")).select(
        F.lit("payment").alias("source"), F.col("order_id").alias("key"),
        F.col("value").alias("record"))
    return o.unionByName(p)


def order_payment_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_payment_union(parse_orders(order_lines(spark, data_dir)).parsed,
                               parse_payments(payment_lines(spark, data_dir)).parsed)


def payment_type_daily_sales(joined: DataFrame) -> DataFrame:
    """Per creation day and payment type over order-number-joined rows."""
    return (joined.where(has_datetime_shape("ctime"))
            .groupBy(day_of("ctime").alias("day"), "payment_type")
            .agg(F.count(F.lit(1)).alias("orders"),
                 exact_sum("actual_amount").alias("total_amount")))


def payment_type_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_type_daily_sales(
        payment_order_join(valid_orders(spark, data_dir), valid_payments(spark, data_dir)))


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order number seen on either side: valid order lines, distinct payment ids, status."""
    o = orders.groupBy(F.col("order_sn")).agg(F.count(F.lit(1)).alias("order_lines"))
    p = (payments.groupBy(F.col("order_id").alias("order_sn"))
         .agg(F.count_distinct("id").alias("payment_ids")))
    j = o.join(p, "order_sn", "full")
    ol = F.coalesce("order_lines", F.lit(0))
    pi = F.coalesce("payment_ids", F.lit(0))
    status = (F.when((ol > 0) & (pi > 0), "matched")
              .when(ol > 0, "order_only").otherwise("payment_only"))
    return j.select("order_sn", ol.alias("order_lines"), pi.alias("payment_ids"),
                    status.alias("status"))


def order_payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_payment_reconciliation(valid_orders(spark, data_dir),
                                        valid_payments(spark, data_dir))


def card_sharing_buyers(current_orders_df: DataFrame, current_payments_df: DataFrame
                        ) -> DataFrame:
    """Bank cards that paid for orders of at least two distinct buyer phones."""
    o = current_orders_df.where(F.col("buy_tel") != "").select("order_sn", "buy_tel")
    p = current_payments_df.where(F.col("bank_card") != "").select("order_id", "bank_card")
    j = o.join(p, o["order_sn"] == p["order_id"])
    return (j.groupBy("bank_card")
            .agg(F.count_distinct("buy_tel").alias("buyers"),
                 F.count_distinct("order_sn").alias("orders"))
            .where(F.col("buyers") >= 2))


def card_sharing_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_sharing_buyers(current_orders(valid_orders(spark, data_dir), ["buy_tel"]),
                               current_payments(valid_payments(spark, data_dir)))


def order_identity_clusters(current_orders_df: DataFrame, current_payments_df: DataFrame
                            ) -> DataFrame:
    """Clusters of current orders linked by a shared buyer phone, consignee phone (a buyer phone
    also links to an equal consignee phone) or bank card of a current payment."""
    orders = current_orders_df.select("order_sn", "buy_tel", "consignee_tel")
    phone_edges = orders.select(
        F.col("order_sn").alias("item"),
        F.explode(F.array("buy_tel", "consignee_tel")).alias("_v")
    ).where(F.col("_v") != "").select("item", F.concat(F.lit("tel:"), "_v").alias("attr"))
    pays = current_payments_df.where(F.col("bank_card") != "")
    card_edges = (orders.select("order_sn")
                  .join(pays, orders["order_sn"] == pays["order_id"])
                  .select(F.col("order_sn").alias("item"),
                          F.concat(F.lit("card:"), "bank_card").alias("attr")))
    items = orders.select(F.col("order_sn").alias("item"))
    comp = bipartite_components(items, phone_edges.unionByName(card_edges))
    # Stored, so that adaptive execution can split a giant cluster in the join.
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()
    return (comp.join(sizes, "component")
            .select(F.col("item").alias("order_sn"), F.col("component").alias("cluster"),
                    "cluster_size"))


def order_identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_identity_clusters(current_orders(valid_orders(spark, data_dir),
                                                  ["buy_tel", "consignee_tel"]),
                                   current_payments(valid_payments(spark, data_dir)))



def payment_delay_by_type(joined: DataFrame) -> DataFrame:
    """Per payment type, hours from order creation (ctime) to payment creation (payment_ctime)
    over order-number-joined rows where both are real times written as yyyy-MM-dd HH:mm:ss:
    pairs, mean and maximum delay (negative when the payment predates the order record)."""
    delay = (clock_seconds("payment_ctime") - clock_seconds("ctime")) / 3600.0
    return (joined.select("payment_type", delay.alias("_d"))
            .where(F.col("_d").isNotNull())
            .groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("_d").alias("avg_delay_hours"),
                 F.max("_d").alias("max_delay_hours")))


def payment_delay_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_delay_by_type(
        payment_order_join(valid_orders(spark, data_dir), valid_payments(spark, data_dir)))
