"""Orders for analysts, without personal data."""

from __future__ import annotations

import hmac
import os
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.orders import current_orders_of
from tidewater.session import work_dir

KEPT_FIELDS = ["state", "goods_id", "goods_count", "actual_amount", "province", "city", "ctime"]


def token(value: Column | str, secret: bytes) -> Column:
    """A keyed token (HMAC-SHA256) of a text; null for null and the empty text.

    Without the secret nobody can tell a text's token, not even by trying all phone numbers. The secret travels inside
    the function: as a literal or a setting it would show in query plans and the event log.
    """

    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([hmac.digest(secret, text.encode(), "sha256").hex() if text else None
                            for text in batch.to_pylist()], pa.string())

    return F.arrow_udf(tokens, "string")(value)


def orders_pseudonymized(current: DataFrame, secret: bytes) -> DataFrame:
    """Current orders with tokens for the phones of buyer and recipient, and no other personal field."""
    if not secret:
        raise ValueError("the secret is empty, so anyone could compute the tokens")
    return current.select("order_sn", token("buy_tel", secret).alias("buyer"), token("consignee_tel", secret).alias("recipient"),
                          *KEPT_FIELDS)


def orders_pseudonymized_job(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write the export table and return it. Without a secret a new one is drawn and forgotten, so the tokens can't be
    matched with those of any other run."""
    path = os.path.join(work_dir(spark, "orders_pseudonymized"), "orders")
    current = current_orders_of(spark, data_dir, ["buy_tel", "consignee_tel", *KEPT_FIELDS])
    orders_pseudonymized(current, secret or secrets.token_bytes(32)).write.parquet(path)
    return spark.read.parquet(path)
