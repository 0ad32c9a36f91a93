"""Reading text files as line tables: per-file line order survives splitting a file into several
partitions, and a custom delimiter yields records that span lines."""

import os
import tempfile

from tidewater.sources.delimited import read_text_lines


def test_lines_are_numbered_in_file_order_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-text-")
    lines = [f"line {i:05d} " + "x" * (i % 37) for i in range(3000)]
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("first\r\nsecond\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_text_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    a = sorted((r.line, r.value) for r in rows if r.file.endswith("a.txt"))
    assert [v for _, v in a] == lines
    assert len({n for n, _ in a}) == len(a)
    b = sorted((r.line, r.value) for r in rows if r.file.endswith("b.txt"))
    assert [v for _, v in b] == ["first", "second"] and b[0][0] < b[1][0]


def test_lines_are_numbered_in_the_scan_and_blank_lines_keep_their_place(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"\xef\xbb\xbffirst\n" + b"\n" * 40_000 + b"last\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, str(tmp_path))
        assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
        rows = sorted((r.line, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [value for _, value in rows] == ["first", *[""] * 40_000, "last"] and len({n for n, _ in rows}) == 40_002


def test_custom_delimiter_records_span_lines(spark):
    folder = tempfile.mkdtemp(prefix="tidewater-records-")
    with open(os.path.join(folder, "m.log"), "w") as fh:
        fh.write("a\nb@@c@@d\r\ne")
    got = [r.value for r in read_text_lines(spark, folder, line_sep="@@").orderBy("line").collect()]
    assert got == ["a\nb", "c", "d\r\ne"]
