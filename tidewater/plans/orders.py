"""Order analytics jobs.

Each job has a transform (DataFrames in, DataFrame out) and a ``*_job(spark, data_dir)`` runner
that reads ``order_lines`` from ``data_dir``, runs the transform, writes what the job writes under
a fresh folder of the session's work area and returns the result DataFrame.

Shared definitions: a *valid order* is a line accepted by ``parse_orders``; the *current orders*
are one row per ``order_sn``, the latest arrived (greatest file, then line) valid line; a creation
time is *well shaped* when the whole ``ctime`` string is ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import (
    clock_seconds,
    day_of,
    has_date_shape,
    has_datetime_shape,
    month_of,
)
from tidewater.operators.aggregates import MONEY_TYPE, approx_distinct, exact_sum, exact_sum_parts
from tidewater.operators.latest import latest_by_key, merge_latest
from tidewater.operators.sequence import global_positions, group_sequence
from tidewater.schemas import ORDER_COLUMNS, ORDER_FIELDS
from tidewater.session import checkpoint_dir, work_dir
from tidewater.sources.delimited import read_table, read_text_lines, write_delimited
from tidewater.sources.fs import exists, list_dir
from tidewater.sources.ingest import Ingested, read_ingested
from tidewater.sources.orders import parse_orders

log = logging.getLogger(__name__)

ORDER_TABLE = "order_lines"


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_TABLE)


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order lines: file, line and the 48 typed fields."""
    return parse_orders(order_lines(spark, data_dir)).valid


# ---------------------------------------------------------------------------------------------
# Ingest and current state


def orders_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order lines, write accepted and quarantined lines in one pass, log the counters and
    return the accepted rows read back from the written table."""
    path = work_dir(spark, "orders")
    counts = write_orders_table(parse_orders(order_lines(spark, data_dir)), path)
    log.info("orders ingest: %s", counts)
    valid, _ = read_ingested(spark, path, ORDER_COLUMNS)
    return valid


def orders_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Valid orders (the 48 typed fields) of a folder of text files, ingested as by ``orders_ingest_job``."""
    table = work_dir(spark, "orders")
    log.info("orders from text: %s", write_orders_table(parse_orders(read_text_lines(spark, path)), table))
    return read_ingested(spark, table, ORDER_COLUMNS)[0].select(*ORDER_COLUMNS)


def write_orders_table(ingested: Ingested, path: str, mode: str = "errorifexists") -> dict:
    """Write a parsed order batch; returns lines read, accepted and rejected by that pass."""
    counts = ingested.write(path, mode=mode, name="orders_ingest")
    if counts["read"] != counts["accepted"] + counts["rejected"]:
        raise RuntimeError(f"ingest counters do not add up: {counts}")
    return counts


def current_orders(valid: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per order_sn: the latest arrived valid line (file, line and 48 fields).

    ``columns`` optionally names the order fields a caller needs; order_sn is always kept. The
    merge carries its payload through the shuffle as one struct, which the optimizer does not
    prune, so a report over a few fields should name them rather than ship every field (remarks
    included) to throw most of them away.
    """
    wanted = ORDER_COLUMNS if columns is None else [
        c for c in ORDER_COLUMNS if c == "order_sn" or c in set(columns)]
    return latest_by_key(valid, ["order_sn"], ["file", "line"],
                         ["file", "line", *wanted]).select("file", "line", *wanted)


def upsert_orders(spark: SparkSession, lines: DataFrame, table_dir: str,
                  quarantine_dir: str | None = None) -> str:
    """Merge a batch of order lines into the current-orders table kept under ``table_dir``.

    The table is stored as numbered versions (``v00001``, ``v00002``, ...); a merge reads the
    newest complete version, merges the batch's valid lines by order_sn (latest arrival wins) and
    writes the next version, so a stopped merge leaves the previous version intact and re-running
    a batch gives the same table. Invalid lines that are not yet in ``quarantine_dir`` are added there.
    Returns the new version.
    """
    parsed = parse_orders(lines)
    staged = work_dir(spark, "order_batch")
    write_orders_table(parsed, staged)
    valid, rejected = parsed.read(staged)
    batch = current_orders(valid)
    latest = latest_version(spark, table_dir)
    merged = batch if latest is None else merge_latest(
        spark.read.parquet(latest), batch, ["order_sn"], ["file", "line"])
    target = next_version(spark, table_dir)
    merged.write.mode("errorifexists").parquet(target)
    if quarantine_dir:
        if exists(spark, quarantine_dir):
            known = spark.read.schema(rejected.schema).parquet(quarantine_dir).select("file", "line")
            rejected = rejected.join(known, ["file", "line"], "left_anti")
        rejected.write.mode("append").parquet(quarantine_dir)
    return target


def _versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Version folders by number, complete or not."""
    names = {os.path.basename(d): d for d in list_dir(spark, table_dir)}
    return {int(name[1:]): d for name, d in names.items() if name[:1] == "v" and name[1:].isdigit()}


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Newest complete version folder of a versioned table, or None."""
    found = _versions(spark, table_dir)
    return next((found[n] for n in sorted(found, reverse=True) if exists(spark, found[n] + "/_SUCCESS")), None)


def next_version(spark: SparkSession, table_dir: str) -> str:
    """A new version folder. The number of a version that a stopped merge left incomplete is not used again."""
    return os.path.join(table_dir, f"v{max(_versions(spark, table_dir), default=0) + 1:05d}")


def order_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-orders table from all order lines; return its 48 columns."""
    root = work_dir(spark, "order_upsert")
    version = upsert_orders(spark, order_lines(spark, data_dir), os.path.join(root, "orders"),
                            os.path.join(root, "quarantine"))
    return spark.read.parquet(version).select(*ORDER_COLUMNS)


def current_orders_of(spark: SparkSession, data_dir: str,
                      columns: Sequence[str] | None = None) -> DataFrame:
    return current_orders(valid_orders(spark, data_dir), columns)


# ---------------------------------------------------------------------------------------------
# Line-level views


def order_line_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct line text: copies and the first arrival (least file, then line)."""
    first = F.min(F.struct("file", "line"))
    return (lines.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
            .select("value", "copies", F.col("_first.file").alias("first_file"),
                    F.col("_first.line").alias("first_line")))


def order_line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_line_dedup(order_lines(spark, data_dir))


def order_state_history(ingested: Ingested) -> DataFrame:
    """Versions of each order in arrival order. Exact repeated line values collapse to their first
    arrival; the last version of each order_sn is the current one."""
    first = F.min(F.struct("file", "line", "order_sn", "state", "utime"))
    firsts = (ingested.parsed.where(F.col("_valid"))
              .groupBy("value").agg(first.alias("_a"))
              .select("_a.order_sn", "_a.state", "_a.utime", "_a.file", "_a.line"))
    seq = group_sequence(firsts, ["order_sn"], ["file", "line"], "version", "is_current")
    return seq.select("order_sn", "version", "state", "utime", "file", "line", "is_current")


def order_state_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_state_history(parse_orders(order_lines(spark, data_dir)))


def orders_ranked_by_amount(valid: DataFrame) -> DataFrame:
    """All valid lines numbered in their natural order: amount descending, then id, file, line."""
    ranked = global_positions(
        valid.select("file", "line", "id", "order_sn", "actual_amount"),
        [F.desc("actual_amount"), "id", "file", "line"], "position")
    return ranked.select("position", "file", "line", "id", "order_sn", "actual_amount") \
        .sortWithinPartitions("position")


def orders_ranked_by_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_ranked_by_amount(valid_orders(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Sales by period


def daily_totals(valid: DataFrame) -> DataFrame:
    """(day, total, rest) over valid lines with a well-shaped ctime: the exact decimal total and, as double,
    what no decimal holds."""
    total, rest = exact_sum_parts("actual_amount")
    return (valid.where(has_datetime_shape("ctime"))
            .groupBy(day_of("ctime").alias("day"))
            .agg(total.alias("total"), rest.alias("rest")))


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """(month, total, rest) from a daily table (day, total, rest); days not shaped yyyy-MM-dd are dropped."""
    return (daily.where(has_date_shape("day"))
            .groupBy(month_of("day").alias("month"))
            .agg(F.sum(F.col("total").cast(MONEY_TYPE)).alias("total"), F.sum("rest").alias("rest")))


def write_period_table(df: DataFrame, key: str, path: str, mode: str = "errorifexists") -> None:
    """Write (period, total) as tab-separated lines sorted by period. Totals are the exact
    decimal sums, printed without trailing fraction zeros (350.5, 100). A total that no decimal holds
    is printed as a double (1.0E30)."""
    plain = F.regexp_replace(F.col("total").cast("string"), r"\.0*\z|(\.[0-9]*[1-9])0+\z", "$1")
    text = F.when(F.col("rest") != 0, whole_total().cast("string")).otherwise(plain)
    out = df.select(key, text.alias("_text"))
    write_delimited(out, path, [key, "_text"], sep="\t", mode=mode, sort_by=[key])


def read_period_table(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a table written by ``write_period_table`` as (period, total, rest)."""
    parts = F.split(F.col("value"), "\t", 2)
    amount = F.get(parts, 1).try_cast("double")
    total = F.when(amount.isNotNull(), F.coalesce(F.get(parts, 1).try_cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE)))
    return spark.read.text(path).select(F.get(parts, 0).alias(key), total.alias("total"),
                                        (amount - total.cast("double")).alias("rest"))


def whole_total() -> Column:
    """The amount, as double, of a row's ``total`` and ``rest``."""
    return F.col("total").cast("double") + F.col("rest")


def as_amounts(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, whole_total().alias("total_amount"))


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales: written as sorted tab-separated lines, returned read back."""
    path = os.path.join(work_dir(spark, "daily_sales"), "daily")
    write_period_table(daily_totals(valid_orders(spark, data_dir)), "day", path)
    return as_amounts(read_period_table(spark, path, "day"), "day")


def sales_rollup(spark: SparkSession, orders: DataFrame, daily_path: str, monthly_path: str,
                 mode: str = "errorifexists") -> dict[str, bool]:
    """Write the daily table, then the monthly table computed from the written daily table.

    The monthly step runs only when the daily step succeeded. Returns which steps succeeded.
    """
    steps = {"daily": False, "monthly": False}
    write_period_table(daily_totals(orders), "day", daily_path, mode)
    steps["daily"] = True
    daily = read_period_table(spark, daily_path, "day")
    write_period_table(monthly_from_daily(daily), "month", monthly_path, mode)
    steps["monthly"] = True
    return steps


def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales re-aggregated from the stored daily table; returned read back."""
    root = work_dir(spark, "monthly_sales")
    daily_path, monthly_path = os.path.join(root, "daily"), os.path.join(root, "monthly")
    sales_rollup(spark, valid_orders(spark, data_dir), daily_path, monthly_path)
    return as_amounts(read_period_table(spark, monthly_path, "month"), "month")


def sales_rollup_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily then monthly sales as one dependent job; both tables returned as one union."""
    root = work_dir(spark, "sales_rollup")
    daily_path, monthly_path = os.path.join(root, "daily"), os.path.join(root, "monthly")
    steps = sales_rollup(spark, valid_orders(spark, data_dir), daily_path, monthly_path)
    log.info("sales rollup steps: %s", steps)
    return rollup_union(read_period_table(spark, daily_path, "day"),
                        read_period_table(spark, monthly_path, "month"))


def rollup_union(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """(grain, period, total_amount) from a daily and a monthly (period, total, rest) table."""
    return (daily.select(F.lit("day").alias("grain"), F.col("day").alias("period"), whole_total().alias("total_amount"))
            .unionByName(monthly.select(F.lit("month").alias("grain"), F.col("month").alias("period"),
                                        whole_total().alias("total_amount"))))


def daily_order_stats(valid: DataFrame) -> DataFrame:
    """Per creation day: distinct orders, lines and amount statistics."""
    return (valid.where(has_datetime_shape("ctime"))
            .groupBy(day_of("ctime").alias("day"))
            .agg(F.count_distinct("order_sn").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 exact_sum("actual_amount").alias("sum_amount"),
                 F.min("actual_amount").alias("min_amount"),
                 F.max("actual_amount").alias("max_amount"))
            .withColumn("avg_amount", F.col("sum_amount") / F.col("lines")))


def daily_order_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_order_stats(valid_orders(spark, data_dir))


def monthly_sales_by_province(current: DataFrame) -> DataFrame:
    """Per province and creation month over current orders."""
    return (current.where(has_datetime_shape("ctime"))
            .groupBy("province", month_of("ctime").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 exact_sum("actual_amount").alias("total_amount")))


def monthly_sales_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_by_province(
        current_orders_of(spark, data_dir, ["province", "ctime", "actual_amount"]))


def buyer_order_summary(current: DataFrame) -> DataFrame:
    """Per non-empty buy_tel over current orders: orders, spend, first and last order day."""
    shaped_day = F.when(has_datetime_shape("ctime"), day_of("ctime"))
    return (current.where(F.col("buy_tel") != "")
            .groupBy("buy_tel")
            .agg(F.count(F.lit(1)).alias("orders"),
                 exact_sum("actual_amount").alias("total_amount"),
                 F.min(shaped_day).alias("first_day"),
                 F.max(shaped_day).alias("last_day")))


def buyer_order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_order_summary(
        current_orders_of(spark, data_dir, ["buy_tel", "ctime", "actual_amount"]))


def buyer_retention_cohorts(current: DataFrame) -> DataFrame:
    """Of the buyers whose first order falls in a month (their cohort), how many order again in each later month,
    and for how much.

    Orders are first reduced to one row per buyer and month, so a buyer with very many orders is a few rows
    in the windows below.
    """
    months = (current.where((F.col("buy_tel") != "") & has_datetime_shape("ctime")
                            & F.substring("ctime", 6, 2).between("01", "12"))
              .groupBy("buy_tel", month_of("ctime").alias("month"))
              .agg(exact_sum("actual_amount").alias("amount"))
              .withColumn("cohort", F.min("month").over(Window.partitionBy("buy_tel"))))

    def number(month: str) -> F.Column:
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")

    active = (months.groupBy("cohort", (number("month") - number("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("buyers"), exact_sum("amount").alias("total_amount")))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return (active.withColumn("cohort_buyers", everyone)
            .select("cohort", "months_since", "buyers", "cohort_buyers",
                    (F.col("buyers") / F.col("cohort_buyers")).alias("retention"), "total_amount"))


def buyer_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_retention_cohorts(current_orders_of(spark, data_dir, ["buy_tel", "ctime", "actual_amount"]))


def _calendar_date(c) -> F.Column:
    return F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date")


def late_arrivals_report(valid: DataFrame) -> DataFrame:
    """Days between an order line's creation day and the arrival day named in its file path."""
    file_day = F.regexp_extract("file", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    created = _calendar_date(day_of("ctime"))
    arrived = _calendar_date(F.when(file_day != "", file_day))
    return (valid.where(has_datetime_shape("ctime"))
            .select("order_sn", created.alias("_c"), arrived.alias("_a"))
            .where(F.col("_c").isNotNull() & F.col("_a").isNotNull())
            .groupBy(F.datediff("_a", "_c").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_sn").alias("orders")))


def late_arrivals_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals_report(valid_orders(spark, data_dir))



def delivery_delay_by_courier(current: DataFrame) -> DataFrame:
    """Hours from order to actual delivery per courier, over current orders with both times real."""
    delay = (clock_seconds("actual_delivery_time") - clock_seconds("order_time")) / 3600.0
    return (current.select("express_name", delay.alias("_d"))
            .where(F.col("_d").isNotNull())
            .groupBy("express_name")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("_d").alias("avg_delay_hours"),
                 F.max("_d").alias("max_delay_hours")))


def delivery_delay_by_courier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_delay_by_courier(current_orders_of(
        spark, data_dir, ["express_name", "order_time", "actual_delivery_time"]))


# ---------------------------------------------------------------------------------------------
# Global statistics and top-k


def order_amount_stats(valid: DataFrame) -> DataFrame:
    """One row: true max and min, exact sum, mean and count of actual_amount."""
    return (valid.agg(F.max("actual_amount").alias("max_amount"),
                      F.min("actual_amount").alias("min_amount"),
                      exact_sum("actual_amount").alias("sum_amount"),
                      F.count(F.lit(1)).alias("count"))
            .select("max_amount", "min_amount",
                    (F.col("sum_amount") / F.when(F.col("count") > 0, F.col("count")))
                    .alias("avg_amount"),
                    "sum_amount", "count"))


def stats_text(stats: DataFrame) -> DataFrame:
    """The one-line text form ``max=..., min=..., avg=..., sum=..., count=...``."""
    def show(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))
    return stats.select(F.concat(
        F.lit("max="), show("max_amount"), F.lit(", min="), show("min_amount"),
        F.lit(", avg="), show("avg_amount"), F.lit(", sum="), show("sum_amount"),
        F.lit(", count="), show("count")).alias("value"))


def order_amount_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics in one pass over the lines that also counts lines read, accepted and rejected;
    writes the one-line text form next to the counters' log line."""
    parsed, obs = parse_orders(order_lines(spark, data_dir)).counted("order_amount_stats")
    stats = order_amount_stats(parsed.where("_valid"))
    # One row: collecting it is bounded, and the text is rendered from it by Spark's own casts.
    result = spark.createDataFrame(stats.collect(), stats.schema)
    log.info("order amount stats counters: %s", obs.get)
    path = os.path.join(work_dir(spark, "order_amount_stats"), "stats")
    stats_text(result).coalesce(1).write.text(path)
    return result


def order_amount_avg(valid: DataFrame) -> DataFrame:
    """Mean of actual_amount over all valid lines (exact sum over count)."""
    mean = F.try_divide(exact_sum("actual_amount"), F.count(F.lit(1)))
    return valid.agg(mean.alias("avg_amount"))


def order_amount_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_amount_avg(valid_orders(spark, data_dir))


def top_order_amounts(valid: DataFrame, k: int = 5) -> DataFrame:
    """The k greatest distinct amounts, descending; each with the order_sn of its line with the
    greatest (id, order_sn). One aggregate row per distinct amount per partition is shuffled,
    then a bounded top-k."""
    best = F.max(F.struct("id", "order_sn"))
    return (valid.groupBy("actual_amount").agg(best.alias("_b"))
            .orderBy(F.desc("actual_amount")).limit(k)
            .select(F.col("_b.order_sn").alias("order_sn"), "actual_amount"))


def top_order_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_order_amounts(valid_orders(spark, data_dir))


def goods_sales_top(valid: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k goods with the greatest total amount (ties: smaller goods_id) and their names."""
    totals = (valid.groupBy("goods_id")
              .agg(F.count(F.lit(1)).alias("lines"),
                   exact_sum("actual_amount").alias("total_amount")))
    top = totals.orderBy(F.desc("total_amount"), "goods_id").limit(k)
    # Both broadcast sides have at most k rows: the product table is filtered where it is read.
    checkpoint_dir(valid.sparkSession)
    top = top.checkpoint()
    names = (products.select(F.col("id").alias("goods_id"), F.col("name").alias("goods_name"))
             .join(F.broadcast(top.select("goods_id")), "goods_id"))
    joined = top.join(F.broadcast(names), "goods_id", "left")
    w = Window.orderBy(F.desc("total_amount"), "goods_id")
    return joined.select(F.row_number().over(w).cast("int").alias("rank"), "goods_id",
                         "goods_name", "lines", "total_amount")


def goods_sales_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return goods_sales_top(valid_orders(spark, data_dir), read_table(spark, data_dir, "products"))


# ---------------------------------------------------------------------------------------------
# Reports and partitioned output


def order_file_quality_report(ingested: Ingested) -> DataFrame:
    """Per file: lines, valid, invalid, blank, repeated (value seen on an earlier row anywhere)
    and valid lines with a badly shaped ctime.

    Repeats are counted without joining lines back to their values: every row is either the
    first arrival of its value or a repeat, so a file's repeats are its lines minus the number of
    distinct values whose first arrival is in that file.
    """
    parsed = ingested.parsed
    per_file = parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_valid")).alias("valid"),
        F.count_if(F.trim("value") == "").alias("blank"),
        F.count_if(F.col("_valid") & ~has_datetime_shape("ctime")).alias("bad_ctime"))
    firsts = (parsed.groupBy("value").agg(F.min(F.struct("file", "line")).alias("_f"))
              .groupBy(F.col("_f.file").alias("file")).agg(F.count(F.lit(1)).alias("_firsts")))
    return (per_file.join(firsts, "file", "left")
            .select("file", "lines", "valid", (F.col("lines") - F.col("valid")).alias("invalid"),
                    "blank",
                    (F.col("lines") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeated"),
                    "bad_ctime"))


def order_file_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_file_quality_report(parse_orders(order_lines(spark, data_dir)))


def with_creation_day(current: DataFrame) -> DataFrame:
    """Prefix a ``day`` column: the creation day, or 'invalid' for a badly shaped ctime."""
    day = F.when(has_datetime_shape("ctime"), day_of("ctime")).otherwise(F.lit("invalid"))
    return current.select(day.alias("day"), *ORDER_COLUMNS)


def write_orders_by_day(current: DataFrame, path: str, before: DataFrame | None = None) -> None:
    """Write current orders into one folder per creation day.

    With ``before``, the current orders that ``path`` was written from, only the days on which an order
    arrived, left or changed are written again, each with all its orders; a day left without orders keeps
    an empty file. Both sides have (file, line) as in ``current_orders``, which tell whether an order changed.
    A stopped call can be repeated.

    Rows are range-partitioned on (day, order_sn): a sale day that holds a large share of the
    orders is written by several tasks, while small days share one task and one file."""
    by_day = with_creation_day(current)
    mode = "static"
    if before is not None:
        was, now = (_order_days(side) for side in (before, current))
        # One row per calendar day at most, so both lists are small.
        days = (was.exceptAll(now).union(now.exceptAll(was))).select("day").distinct().checkpoint()
        emptied = days.join(now.select("day").distinct(), "day", "left_anti").collect()
        by_day, mode = by_day.join(F.broadcast(days), "day", "left_semi"), "dynamic"
        for row in emptied:
            by_day.drop("day").limit(0).write.mode("overwrite").parquet(os.path.join(path, f"day={row.day}"))
    (by_day.repartitionByRange("day", "order_sn")
     .write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("day").parquet(path))


def _order_days(current: DataFrame) -> DataFrame:
    """What tells one state of an order from another, and the day that it is filed under."""
    day = F.when(has_datetime_shape("ctime"), day_of("ctime")).otherwise(F.lit("invalid"))
    return current.select("order_sn", "file", "line", day.alias("day"))


def read_orders_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-day order table; the schema is given so that ``day`` stays a string rather
    than being inferred from the folder names as a date."""
    schema = ", ".join(["day string", *[f"{n} {t}" for n, t in ORDER_FIELDS]])
    return spark.read.schema(schema).parquet(path).select("day", *ORDER_COLUMNS)


def orders_partitioned_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "orders_by_day"), "orders")
    write_orders_by_day(current_orders_of(spark, data_dir), path)
    return read_orders_by_day(spark, path)


# ---------------------------------------------------------------------------------------------
# Approximate statistics


def approx_amount_quantiles_monthly(valid: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per creation month: exact line count and approximate p50, p90, p99 of actual_amount.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    partitions; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("actual_amount", [0.5, 0.9, 0.99], accuracy)
    return (valid.where(has_datetime_shape("ctime"))
            .groupBy(month_of("ctime").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_amount_quantiles_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_amount_quantiles_monthly(valid_orders(spark, data_dir))


def approx_distinct_buyers_per_goods(valid: DataFrame) -> DataFrame:
    """Per goods_id: approximate distinct non-empty buy_tel."""
    buyer = F.when(F.col("buy_tel") != "", F.col("buy_tel"))
    return (valid.groupBy("goods_id")
            .agg(approx_distinct(buyer).alias("est_buyers")))


def approx_distinct_buyers_per_goods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_buyers_per_goods(valid_orders(spark, data_dir))


def daily_sales_by_state(valid: DataFrame) -> DataFrame:
    """Per creation day and order state (exactly as written): lines and exact amount totals, over
    valid lines with a well-shaped ctime. The daily totals count every state alike; this splits
    them, e.g. to separate refunding orders from paid ones."""
    return (valid.where(has_datetime_shape("ctime"))
            .groupBy(day_of("ctime").alias("day"), "state")
            .agg(F.count(F.lit(1)).alias("lines"),
                 exact_sum("actual_amount").alias("total_amount")))


def daily_sales_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales_by_state(valid_orders(spark, data_dir))


def refund_share_by_goods(current: DataFrame) -> DataFrame:
    """Per goods_id over current orders: orders, orders in refund or after-sales, their share and
    their exact amount total.

    An order counts as refunded when its state is REFUNDING or its after_sales_state is set and
    non-zero. One grouped aggregate with partial aggregation, so a goods_id holding a large share
    of all orders is reduced within each partition before the shuffle.
    """
    refunded = ((F.col("state") == "REFUNDING")
                | (F.coalesce(F.col("after_sales_state"), F.lit(0)) != 0))
    return (current.groupBy("goods_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(refunded).alias("refund_orders"),
                 exact_sum(F.when(refunded, F.col("actual_amount"))).alias("refund_amount"))
            .select("goods_id", "orders", "refund_orders",
                    (F.col("refund_orders") / F.col("orders")).alias("refund_share"),
                    "refund_amount"))


def refund_share_by_goods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_share_by_goods(current_orders_of(
        spark, data_dir, ["goods_id", "state", "after_sales_state", "actual_amount"]))
