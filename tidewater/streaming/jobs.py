"""Structured Streaming jobs over folders of arriving line-table files.

Input files hold line-table rows (``file``, ``line``, ``value``). Each job is a file-source stream
with ``foreachBatch``: the batch is parsed with the same definitions as the batch jobs and its changes
are stored under the batch id. Progress is saved in the stream's checkpoint, so a stopped job restarts
where it left off; a batch whose effects were written but not yet committed is re-run without changing
the result. Outputs do not depend on the order in which files are picked up, because rows are ordered
by their own (file, line).

A batch takes up all files that are waiting, spread over the cluster's cores: the cost of starting a batch
and of looking up stored state then doesn't grow with the number of files. ``max_files`` bounds the files of
a batch, for a stream that should save its progress more often.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.orders import daily_totals, monthly_from_daily, rollup_union
from tidewater.plans.payments import attached_payment, eligible_payments
from tidewater.plans.text import word_count
from tidewater.plans.traffic import traffic_totals
from tidewater.operators.aggregates import MONEY_TYPE
from tidewater.schemas import (
    LINE_TABLE_SCHEMA,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    PAYMENT_COLUMNS,
    TRAFFIC_COUNTERS,
)
from tidewater.sources import fs
from tidewater.sources.ingest import read_ingested
from tidewater.sources.orders import parse_orders
from tidewater.sources.payments import parse_payments
from tidewater.sources.traffic import parse_traffic
from tidewater.streaming.tables import latest_table, totals_table

log = logging.getLogger(__name__)

_ARRIVAL = "file string, line bigint, "
_ORDER_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in ORDER_FIELDS)
_PAYMENT_SCHEMA = ", ".join(f"{name} string" for name in PAYMENT_COLUMNS)


def line_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """A stream of line-table rows from the files arriving in ``source_dir``."""
    reader = spark.readStream.schema(LINE_TABLE_SCHEMA)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source_dir)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str) -> None:
    """Process every file available now, in one micro-batch unless the stream bounds its files, then
    stop. Re-running with the same checkpoint continues after the last committed batch."""
    query = (stream.writeStream.queryName(name).foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------------------------------------
# Order ingest


def orders_stream_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Append each batch's valid order lines to the orders table under ``out_dir``/table and its
    invalid lines to the quarantine side of it; per-batch counters go to ``out_dir``/counts.
    Returns the orders table (file, line and the 48 typed fields)."""
    table, counts = os.path.join(out_dir, "table"), os.path.join(out_dir, "counts")

    def process(batch: DataFrame, batch_id: int) -> None:
        got = parse_orders(batch).write(os.path.join(table, f"batch={batch_id}"),
                                        mode="overwrite", name=f"orders_batch_{batch_id}")
        log.info("orders batch %s: %s", batch_id, got)
        (spark.createDataFrame([(batch_id, got["read"], got["accepted"], got["rejected"])],
                               "batch bigint, read bigint, accepted bigint, rejected bigint")
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(counts, f"batch={batch_id}")))

    run_available(line_stream(spark, source_dir, max_files), process, checkpoint,
                  "orders_stream_ingest")
    if not fs.exists(spark, table):  # no file has arrived yet
        return spark.createDataFrame([], _ARRIVAL + _ORDER_SCHEMA)
    return read_ingested(spark, table, ORDER_COLUMNS)[0]


# ---------------------------------------------------------------------------------------------
# Running totals


def traffic_stream_totals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Keep per-phone 64-bit traffic totals current as log files arrive; invalid lines go to
    ``out_dir``/quarantine. Returns the totals table."""
    totals = totals_table(os.path.join(out_dir, "totals"), "phone string, " + ", ".join(f"{c} bigint" for c in TRAFFIC_COUNTERS),
                          ["phone"], TRAFFIC_COUNTERS)
    quarantine = os.path.join(out_dir, "quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ingested = parse_traffic(batch)
        ingested.rejected.write.mode("overwrite").parquet(
            os.path.join(quarantine, f"batch={batch_id}"))
        totals.add(traffic_totals(ingested.valid), batch_id)
        batch.unpersist()

    run_available(line_stream(spark, source_dir, max_files), process, checkpoint,
                  "traffic_stream_totals")
    return totals.read(spark)


def word_count_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Keep word counts (trimmed lines, single-space split) current as text files arrive."""
    counts = totals_table(os.path.join(out_dir, "counts"), "word string, count bigint", ["word"], ["count"])

    def process(batch: DataFrame, batch_id: int) -> None:
        counts.add(word_count(batch), batch_id)

    run_available(line_stream(spark, source_dir, max_files), process, checkpoint,
                  "word_count_stream")
    return counts.read(spark)


def daily_sales_incremental(spark: SparkSession, source_dir: str, out_dir: str,
                            checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Keep the daily and monthly sales tables current as order files arrive.

    Each batch adds its totals to the days and months that it touches; late lines change their own past day.
    Returns (grain, period, total_amount) for both tables.
    """
    def sums(grain: str, name: str):
        return totals_table(os.path.join(out_dir, name), f"{grain} string, total {MONEY_TYPE}, rest double", [grain],
                            ["total", "rest"])

    days, months = sums("day", "daily"), sums("month", "monthly")

    def process(batch: DataFrame, batch_id: int) -> None:
        daily = days.add(daily_totals(parse_orders(batch).valid), batch_id)
        months.add(monthly_from_daily(daily), batch_id)

    run_available(line_stream(spark, source_dir, max_files), process, checkpoint,
                  "daily_sales_incremental")
    return rollup_union(days.read(spark), months.read(spark))


# ---------------------------------------------------------------------------------------------
# Stream-stream join by order number


def order_payment_stream_join(spark: SparkSession, orders_dir: str, payments_dir: str,
                              out_dir: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Join order and payment lines arriving as two streams by order number.

    The state keeps, per order_sn, the order line with the greatest id (then last arrived), and per
    order_id the online payment with the greatest payment id (then last arrived). Each batch stores its
    own choices and then pairs anew the order numbers that it holds, so every order appears once, with its
    current choice, however late either side arrives.
    """
    choice = ["id", "file", "line"]
    order_state = latest_table(os.path.join(out_dir, "order_state"), _ARRIVAL + _ORDER_SCHEMA, "order_sn", choice)
    payment_state = latest_table(os.path.join(out_dir, "payment_state"), _ARRIVAL + _PAYMENT_SCHEMA, "order_id", choice)
    paid = ", ".join(f"payment_{c} string" for c in PAYMENT_COLUMNS[1:])
    pairs = latest_table(os.path.join(out_dir, "joined"), f"{_ORDER_SCHEMA}, {paid}, paired_in bigint", "order_sn", ["paired_in"])
    orders = line_stream(spark, orders_dir, max_files).withColumn("side", F.lit("order"))
    payments = line_stream(spark, payments_dir, max_files).withColumn("side", F.lit("payment"))

    def process(batch: DataFrame, batch_id: int) -> None:
        o = parse_orders(batch.where(F.col("side") == "order").drop("side")).valid
        p = eligible_payments(parse_payments(batch.where(F.col("side") == "payment").drop("side")).valid)
        o = order_state.add(order_state.combine(o.select("file", "line", *ORDER_COLUMNS)), batch_id)
        p = payment_state.add(payment_state.combine(p.select("file", "line", *PAYMENT_COLUMNS)), batch_id)
        # State only gains order numbers, so pairs can change but never disappear.
        touched = o.select("order_sn").union(p.select("order_id")).distinct()
        known = order_state.combine(order_state.changes(spark).join(touched, "order_sn", "left_semi"))
        paying = payment_state.combine(payment_state.changes(spark).join(
            touched.withColumnRenamed("order_sn", "order_id"), "order_id", "left_semi"))
        pairs.add(known.join(paying, known["order_sn"] == paying["order_id"])
                  .select(*[known[c] for c in ORDER_COLUMNS], *attached_payment(paying), F.lit(batch_id).cast("bigint").alias("paired_in")),
                  batch_id)

    run_available(orders.unionByName(payments), process, checkpoint, "order_payment_stream_join")
    return pairs.read(spark).drop("paired_in")
