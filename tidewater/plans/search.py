"""A search index over text files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import java_trim
from tidewater.plans.text import text_lines
from tidewater.session import checkpoint_dir, work_dir


def text_search_index(lines: DataFrame) -> DataFrame:
    """(word, file, count, weight): how often each word occurs in each file that has it, and how strongly it marks the
    file. The weight is the count times ln(files / files with the word), so a word of every file has none.

    Words are cut as in ``word_count``; the empty word is left out.
    """
    checkpoint_dir(lines.sparkSession)
    words = lines.select("file", F.explode(F.split(java_trim("value"), " ")).alias("word")).where("word != ''")
    # Both sides of the join are plain scans, so a word of very many files is spread over tasks.
    found = words.groupBy("word", "file").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("files")).checkpoint()
    files = lines.select("file").distinct().count()
    weight = F.col("count") * F.log(F.lit(float(files)) / F.col("files"))
    return found.join(spread, "word").select("word", "file", "count", weight.alias("weight"))


def write_index(index: DataFrame, path: str) -> None:
    """Write the index sorted by word, so that the statistics in the Parquet files lead a look-up to the few that hold it."""
    index.repartitionByRange("word", "file").sortWithinPartitions("word", "file").write.parquet(path)


def search(spark: SparkSession, path: str, words: list[str], k: int = 10) -> DataFrame:
    """The ``k`` files that the given words mark most, best first (ties: smaller name), with their summed weight."""
    return (spark.read.parquet(path).where(F.col("word").isin(words)).groupBy("file").agg(F.sum("weight").alias("weight"))
            .orderBy(F.desc("weight"), "file").limit(k))


def text_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "text_search_index"), "index")
    write_index(text_search_index(text_lines(spark, data_dir)), path)
    return spark.read.parquet(path)
