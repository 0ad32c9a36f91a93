"""Product jobs: dump ingest and the upsert of a dump into the product table."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.latest import latest_by_key
from tidewater.schemas import PRODUCT_COLUMNS
from tidewater.session import work_dir
from tidewater.sources.delimited import read_table
from tidewater.sources.ingest import read_ingested
from tidewater.sources.products import FEED_COLUMNS, parse_product_feed

log = logging.getLogger(__name__)

FEED_TABLE = "product_feed_lines"


def product_feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump; write accepted and quarantined lines in one pass; return accepted rows."""
    path = work_dir(spark, "product_feed")
    counts = parse_product_feed(read_table(spark, data_dir, FEED_TABLE)).write(
        path, name="product_feed_ingest")
    log.info("product feed ingest: %s", counts)
    valid, _ = read_ingested(spark, path, FEED_COLUMNS)
    return valid


def merge_product_feed(products: DataFrame, feed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a product dump into the product table by id.

    Per id, the last arrived valid dump line (price rounded half up to two decimals) replaces the
    product or is inserted; other products keep their row. Returns (merged table, one-row counts
    of inserted and updated ids).
    """
    feed = parse_product_feed(feed_lines, price_scale=2).valid
    latest = latest_by_key(feed, ["id"], ["file", "line"], FEED_COLUMNS).select(*PRODUCT_COLUMNS)
    price_type = dict(products.dtypes)["price"]
    latest = latest.withColumn("price", F.col("price").cast(price_type))
    keys = products.select("id", F.lit(True).alias("_existing"))
    tagged = latest.join(keys, "id", "left")
    kept = products.join(latest.select("id"), "id", "left_anti")
    merged = kept.select(*PRODUCT_COLUMNS).unionByName(tagged.select(*PRODUCT_COLUMNS))
    counts = tagged.agg(F.count_if(F.col("_existing").isNull()).alias("inserted"),
                        F.count_if(F.col("_existing")).alias("updated"))
    return merged, counts


def product_feed_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dump into the product table, write the merged table and return it."""
    merged, counts = merge_product_feed(read_table(spark, data_dir, "products"),
                                        read_table(spark, data_dir, FEED_TABLE))
    path = os.path.join(work_dir(spark, "product_merge"), "products")
    merged.write.parquet(path)
    log.info("product merge: %s", counts.collect()[0].asDict())
    return spark.read.parquet(path)
