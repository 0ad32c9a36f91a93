"""Text jobs: word counts over lines, delimited multi-line records, and frequent words.

Words are produced with ``explode`` over a built-in ``split`` and counted with a grouped count,
which combines on the map side: a very frequent word is reduced inside each partition first.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import java_trim, split_drop_trailing
from tidewater.session import work_dir
from tidewater.sources.delimited import read_table, write_delimited

TEXT_TABLE = "text_lines"
MESSAGE_TABLE = "message_files"
RECORD_DELIMITER = "@@"
# Unicode white space (the White_Space property), for record words.
_WHITE_SPACE = r"(?U)\s+"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEXT_TABLE)


def count_words(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame) -> DataFrame:
    """Trim each line of characters up to U+0020, split at every single space, count pieces.

    Empty pieces (doubled spaces, lines empty after trimming) count as the empty word."""
    return count_words(lines.select(F.explode(F.split(java_trim("value"), " ")).alias("word")))


def word_count_untrimmed(lines: DataFrame) -> DataFrame:
    """Split each untrimmed line at every single space, drop trailing empty pieces, count."""
    return count_words(lines.select(
        F.explode(split_drop_trailing("value", " ")).alias("word")))


def _write_counts(spark: SparkSession, counts: DataFrame, name: str) -> DataFrame:
    """Write word counts as tab-separated lines sorted by word (byte order); return them."""
    root = work_dir(spark, name)
    table = os.path.join(root, "table")
    counts.write.parquet(table)
    back = spark.read.parquet(table)
    write_delimited(back, os.path.join(root, "text"), ["word", "count"], sort_by=["word"])
    return back


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_counts(spark, word_count(text_lines(spark, data_dir)), "word_count")


def word_count_untrimmed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_counts(spark, word_count_untrimmed(text_lines(spark, data_dir)),
                         "word_count_untrimmed")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words (ties: smaller word), as (word, est_count).

    Counts come from the exact distributed word count, so the count error is zero; the top-k is a
    bounded per-partition selection, never a global sort."""
    return (counts.orderBy(F.desc("count"), "word").limit(k)
            .select("word", F.col("count").alias("est_count")))


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(word_count(text_lines(spark, data_dir)))


def record_scan(files: DataFrame, delimiter: str = RECORD_DELIMITER, path_col: str = "path",
                body_col: str = "body") -> DataFrame:
    """Cut each file body at every occurrence of ``delimiter`` (left to right, no overlap).

    Pieces between delimiters are records, empty ones included; the piece after the last
    delimiter is a record only when non-empty. Line breaks inside records are kept.
    Returns (path, record_no, record) with record_no 0-based within the file.
    """
    pieces = F.split(F.col(body_col), re.escape(delimiter))
    n = F.size(pieces)
    keep = F.when(F.get(pieces, n - 1) == "", F.slice(pieces, 1, n - 1)).otherwise(pieces)
    return (files.select(F.col(path_col).alias("path"), F.posexplode(keep))
            .select("path", F.col("pos").cast("bigint").alias("record_no"),
                    F.col("col").alias("record")))


def record_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_scan(read_table(spark, data_dir, MESSAGE_TABLE))


def record_word_count(records: DataFrame) -> DataFrame:
    """Per word (maximal run of non-white-space characters): occurrences and records holding it."""
    words = (records.select("path", "record_no",
                            F.explode(F.split("record", _WHITE_SPACE)).alias("word"))
             .where(F.col("word") != ""))
    per_record = words.groupBy("word", "path", "record_no").agg(F.count(F.lit(1)).alias("_n"))
    return per_record.groupBy("word").agg(F.sum("_n").alias("count"),
                                          F.count(F.lit(1)).alias("records"))


def record_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_word_count(record_scan(read_table(spark, data_dir, MESSAGE_TABLE)))
