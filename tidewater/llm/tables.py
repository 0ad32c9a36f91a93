"""Helpers shared by the corpus operators: stored intermediate tables and payload columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    This cuts the lineage: a lost executor re-reads files instead of recomputing, and several readers
    share one computation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def payload(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that an operator's own column names can't clash
    with them. ``unpacked`` restores them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row")


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col("row").getField(c).alias(c) for c in columns])


def read_documents(spark, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
