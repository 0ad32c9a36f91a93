"""Conversion jobs: text to and from compressed text, SequenceFile, ORC and Parquet.

Compressing and decompressing jobs take the folder to read and the folder to write; the
``*_job(spark, data_dir)`` runners that start from a table write the table's values first.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS
from tidewater.session import work_dir
from tidewater.sources.delimited import read_table
from tidewater.sources.formats import (
    columns_as_text_line,
    read_sequence_file,
    read_text,
    record_as_text,
    recompress_text,
    write_sequence_file,
    write_text,
)
from tidewater.sources.payments import parse_payments

log = logging.getLogger(__name__)


def _values(spark: SparkSession, data_dir: str, table: str = "text_lines") -> DataFrame:
    return read_table(spark, data_dir, table).select("value")


def compress_table_job(spark: SparkSession, data_dir: str, codec: str) -> DataFrame:
    """Write the text lines with ``codec`` and return the lines read back from the output."""
    path = os.path.join(work_dir(spark, f"text_{codec}"), "out")
    write_text(_values(spark, data_dir), path, codec)
    return read_text(spark, path)


def text_to_gzip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compress_table_job(spark, data_dir, "gzip")


def text_to_snappy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compress_table_job(spark, data_dir, "snappy")


def text_to_lzo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compress_table_job(spark, data_dir, "lzo")


def decompress_text(spark: SparkSession, source: str, target: str,
                    mode: str = "errorifexists") -> DataFrame:
    """Decompress a folder of compressed text files (codec by extension) into plain text;
    return the lines read back from the plain output."""
    recompress_text(spark, source, target, "none", mode)
    return read_text(spark, target)


def convert_text(spark: SparkSession, source: str, target: str, codec: str,
                 mode: str = "errorifexists") -> DataFrame:
    """Re-encode a folder of text files with ``codec``; return the lines read back."""
    recompress_text(spark, source, target, codec, mode)
    return read_text(spark, target)


def text_to_seqfile(values: DataFrame, path: str, num_files: int | None = 1) -> DataFrame:
    """Pack text lines into a block-compressed SequenceFile (null keys, text values); return the
    values read back. File names are not kept."""
    write_sequence_file(values, path, num_files)
    return read_sequence_file(values.sparkSession, path)


def text_to_seqfile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "seqfile"), "out")
    return text_to_seqfile(_values(spark, data_dir), path)


def seqfile_to_text(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the values of SequenceFile(s) as plain text lines, duplicates kept; return the lines
    read back."""
    write_text(read_sequence_file(spark, source), target, "none")
    return read_text(spark, target)


def payments_to_orc(spark: SparkSession, lines: DataFrame, path: str,
                    quarantine: str | None = None) -> DataFrame:
    """Store valid payment lines as ORC (8 string columns, zlib); short lines go to
    ``quarantine``. Returns the rows read back."""
    ingested = parse_payments(lines)
    ingested.valid.select(*PAYMENT_COLUMNS).write.option("compression", "zlib").orc(path)
    if quarantine:
        ingested.rejected.write.parquet(quarantine)
    return spark.read.orc(path)


def payments_to_orc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "payments_orc")
    return payments_to_orc(spark, read_table(spark, data_dir, "payment_lines"),
                           os.path.join(root, "orc"), os.path.join(root, "quarantine"))


def orc_to_text(spark: SparkSession, source: str, target: str, columns: int = 8) -> DataFrame:
    """Write ORC rows as comma-joined lines of their first ``columns`` columns (NULL as the token
    null); return the lines read back."""
    write_text(columns_as_text_line(spark.read.orc(source), columns), target, "none")
    return read_text(spark, target)


def orders_as_strings(lines: DataFrame) -> DataFrame:
    """Each order line as 48 nullable strings: split on '##' with limit 48; trailing empty and
    missing fields are NULL, earlier empty fields stay empty; nothing is parsed or trimmed."""
    fields = F.split(F.col("value"), "##", len(ORDER_COLUMNS))
    filled = F.array_max(F.transform(fields, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    kept = F.when(F.col("value") == "", fields).otherwise(F.slice(fields, 1, filled))
    staged = lines.select(F.explode(F.array(kept)).alias("_f"))
    return staged.select(*[F.get(F.col("_f"), i).alias(c) for i, c in enumerate(ORDER_COLUMNS)])


def orders_to_parquet(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Store every order line, invalid ones included, as 48 optional string columns; return the
    records read back."""
    orders_as_strings(lines).write.parquet(path)
    return spark.read.parquet(path)


def orders_to_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "orders_parquet"), "out")
    return orders_to_parquet(spark, read_table(spark, data_dir, "order_lines"), path)


def parquet_to_text(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Render every record of a Parquet dataset as ``name: value`` lines (NULL columns skipped),
    records separated by one blank line; returns one row per record with its text."""
    records = record_as_text(spark.read.parquet(source))
    # Each record text ends with a line feed; the writer adds one more, leaving a blank line.
    records.write.text(target)
    return records


def parquet_to_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = os.path.join(work_dir(spark, "parquet_text"), "out")
    return parquet_to_text(spark, os.path.join(data_dir, "products.parquet"), target)

