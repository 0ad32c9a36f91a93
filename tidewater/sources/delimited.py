"""Delimited text sink and line-table sources.

Text written here is unquoted: fields are joined with the separator and NULL becomes a token
(``null`` by default). ``strict=True`` fails the write when a field would corrupt the layout
(a separator inside any field but the last, or a line break anywhere).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table stored as ``<data_dir>/<name>.parquet``, read in the splits it is stored in."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Text files as a line table: ``file`` (source path), ``line`` and ``value``.

    ``line`` orders the lines of one file: it is the byte where the line's split starts, plus the place of the line
    among the rows of its task. Splits of full size have a task of their own or follow each other in one, so numbers
    grow with the position in the file; they may have gaps. A byte-order mark at the start of a file is dropped.
    ``line_sep`` sets a custom record delimiter. Nothing is shuffled.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    start = F.col("_metadata.file_block_start")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    # A split also reads the line that starts right behind it, hence one more for later splits.
    return reader.text(path).select(F.col("_metadata.file_path").alias("file"),
                                    (start + place + F.when(start > 0, 2).otherwise(1)).alias("line"), "value")


def text_field(c: Column | str, null_token: str = "null") -> Column:
    """A column as unquoted text: NULL as ``null_token``, numbers and decimals as Spark prints
    them (decimals keep their scale)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(null_token))


def delimited_lines(df: DataFrame, columns: Sequence[Column | str] | None = None, sep: str = "\t",
                    null_token: str = "null") -> Column:
    """One text line per row: the given columns (default all) joined by ``sep``."""
    cols = list(columns) if columns is not None else df.columns
    return F.concat_ws(sep, *[text_field(c, null_token) for c in cols])


def write_delimited(df: DataFrame, path: str, columns: Sequence[Column | str] | None = None,
                    sep: str = "\t", mode: str = "errorifexists", sort_by: Sequence[str] = (),
                    null_token: str = "null", compression: str | None = None,
                    strict: bool = False) -> None:
    """Write rows as unquoted delimited text lines.

    ``mode`` follows Spark's save modes; the default fails when ``path`` exists. ``sort_by``
    writes the lines in that order across the part files (range-partitioned, no single task).
    """
    cols = list(columns) if columns is not None else list(df.columns)
    out = df.orderBy(*sort_by) if sort_by else df
    line = delimited_lines(out, cols, sep, null_token)
    if strict:
        bad = F.lit(False)
        for i, c in enumerate(cols):
            t = text_field(c, null_token)
            bad = bad | t.contains("\n") | t.contains("\r")
            if i < len(cols) - 1:
                bad = bad | t.contains(sep)
        line = F.when(bad, F.raise_error(F.lit("a field contains the separator or a line break"))
                      ).otherwise(line)
    lines = out.select(line.alias("value"))
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
