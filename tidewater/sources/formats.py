"""Dataset conversions between plain text, compressed text, SequenceFile, ORC and Parquet.

Every conversion is a whole-dataset Spark job: the codecs are the ones Spark and Hadoop ship, used
through the DataFrame readers and writers. Readers pick the codec from the file extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import fs

# lzop-framed LZO, a codec class bundled with Spark's Hadoop client.
LZOP_CODEC = "io.airlift.compress.lzo.LzopCodec"
# Writer compression option for each codec name; 'none' writes plain text.
TEXT_CODECS: dict[str, str | None] = {
    "none": None,
    "gzip": "gzip",
    "bzip2": "bzip2",
    "deflate": "deflate",
    "snappy": "snappy",
    "lzo": LZOP_CODEC,
}
# File extension each codec writes.
CODEC_EXTENSIONS: dict[str, str] = {
    "none": "", "gzip": ".gz", "bzip2": ".bz2", "deflate": ".deflate", "snappy": ".snappy",
    "lzo": ".lzo",
}
# Codec classes the text reader may use, chosen by extension. LZO must be listed explicitly:
# without it a .lzo file is read as plain bytes and silently gives garbage.
_READ_CODECS = ",".join([
    "org.apache.hadoop.io.compress.DefaultCodec",
    "org.apache.hadoop.io.compress.GzipCodec",
    "org.apache.hadoop.io.compress.BZip2Codec",
    "org.apache.hadoop.io.compress.SnappyCodec",
    "org.apache.hadoop.io.compress.Lz4Codec",
    LZOP_CODEC,
])


def write_text(values: DataFrame, path: str, codec: str = "none",
               mode: str = "errorifexists") -> None:
    """Write a single string column as text lines, compressed with ``codec`` (see TEXT_CODECS).

    No shuffle: each input partition writes its own part file. The default mode fails when the
    output exists; pass ``mode='overwrite'`` to replace it.
    """
    if codec not in TEXT_CODECS:
        raise ValueError(f"unknown codec {codec!r}; use one of {sorted(TEXT_CODECS)}")
    writer = values.select(F.col(values.columns[0]).alias("value")).write.mode(mode)
    option = TEXT_CODECS[codec]
    if option:
        writer = writer.option("compression", option)
    writer.text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files of any supported codec (chosen by extension) as ``value`` lines."""
    return spark.read.option("io.compression.codecs", _READ_CODECS).text(path)


def recompress_text(spark: SparkSession, source: str, target: str, codec: str,
                    mode: str = "errorifexists") -> None:
    """Convert a folder of text files to ``codec``; lines are copied unchanged."""
    write_text(read_text(spark, source), target, codec, mode)


def write_sequence_file(values: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write a string column as block-compressed SequenceFile(s) with null keys and text values.

    ``num_files=None`` writes one file per partition, in parallel; ``num_files=1`` packs all
    records into a single file, which means a single writer task. Fails if ``path`` exists.
    """
    spark = values.sparkSession
    if fs.exists(spark, path):
        raise FileExistsError(path)
    rdd = values.select(values.columns[0]).rdd
    if num_files is not None and num_files < rdd.getNumPartitions():
        # A shuffle rather than a plain coalesce: the upstream work stays spread over all tasks
        # and only the writing is narrowed to ``num_files`` tasks.
        rdd = rdd.coalesce(num_files, shuffle=True)
    pairs = rdd.map(lambda row: (None, row[0]))
    pairs.saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.NullWritable",
        valueClass="org.apache.hadoop.io.Text",
        conf={
            "mapreduce.output.fileoutputformat.compress": "true",
            "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
            "mapreduce.output.fileoutputformat.compress.codec":
                "org.apache.hadoop.io.compress.DefaultCodec",
        })


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Values of SequenceFile(s) with text values, as a ``value`` column (keys ignored)."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.NullWritable",
                                          "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd.map(lambda kv: (kv[1],)), "value string")


def columns_as_text_line(df: DataFrame, n: int | None = None, sep: str = ",",
                         null_token: str = "null") -> DataFrame:
    """Join the first ``n`` columns (by position) into one unquoted line per row."""
    cols = df.columns[:n] if n else df.columns
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_token))
                                        for c in cols]).alias("value"))


def record_as_text(df: DataFrame) -> DataFrame:
    """Render each record as ``name: value`` lines (one per non-NULL column, schema order), each
    ended by a line feed. Binary columns are decoded as UTF-8 text."""
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        text = F.decode(c, "UTF-8") if field.dataType.typeName() == "binary" else c.cast("string")
        parts.append(F.concat(F.lit(f"{field.name}: "), text, F.lit("\n")))
    # concat_ws skips NULLs, which drops the lines of NULL columns.
    return df.select(F.concat_ws("", *parts).alias("text"))
