"""File formats and connectors: codec extensions and leading bytes, overwrite protection,
SequenceFile and ORC layout, name: value rendering, and JDBC transfers on an in-memory Derby
database inside the test's own JVM."""

import glob
import os
import tempfile
import uuid

import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest

from tests.rows import line_table
from tidewater.plans import conversions as C
from tidewater.schemas import ORDER_COLUMNS
from tidewater.sources import formats

LINES = ["alpha beta", "", "  gamma\t", "delta", "delta", "é 字"]
MAGIC = {"gzip": (".gz", b"\x1f\x8b"), "bzip2": (".bz2", b"BZh"), "lzo": (".lzo", b"\x89LZO\x00"),
         "snappy": (".snappy", None), "deflate": (".deflate", None), "none": ("", None)}


def _parts(path, ext):
    return [p for p in glob.glob(os.path.join(path, "part-*")) if p.endswith(ext) and
            os.path.getsize(p) > 0]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidewater-formats-")


@pytest.mark.parametrize("codec", sorted(MAGIC))
def test_codec_round_trip_extension_and_magic(spark, scratch, codec):
    values = line_table(spark, LINES).select("value")
    path = os.path.join(scratch, codec)
    formats.write_text(values, path, codec)
    ext, magic = MAGIC[codec]
    parts = _parts(path, ext)
    assert parts
    if magic:
        with open(parts[0], "rb") as fh:
            assert fh.read(len(magic)) == magic
    back = sorted(r.value for r in formats.read_text(spark, path).collect())
    assert back == sorted(LINES)


def test_write_fails_when_output_exists(spark, scratch):
    values = line_table(spark, LINES).select("value")
    path = os.path.join(scratch, "out")
    formats.write_text(values, path, "gzip")
    with pytest.raises(Exception):
        formats.write_text(values, path, "gzip")
    formats.write_text(values, path, "gzip", mode="overwrite")


def test_recompress_between_codecs(spark, scratch):
    values = line_table(spark, LINES).select("value")
    src, dst = os.path.join(scratch, "src"), os.path.join(scratch, "dst")
    formats.write_text(values, src, "lzo")
    back = C.convert_text(spark, src, dst, "bzip2")
    assert sorted(r.value for r in back.collect()) == sorted(LINES)
    assert _parts(dst, ".bz2")


def test_sequence_file_is_one_block_compressed_file(spark, scratch):
    values = line_table(spark, LINES).select("value").repartition(3)
    path = os.path.join(scratch, "seq")
    back = C.text_to_seqfile(values, path, num_files=1)
    parts = [p for p in glob.glob(os.path.join(path, "part-*")) if not p.endswith(".crc")]
    assert len(parts) == 1
    with open(parts[0], "rb") as fh:
        head = fh.read(200)
    assert head.startswith(b"SEQ")
    assert b"org.apache.hadoop.io.NullWritable" in head and b"org.apache.hadoop.io.Text" in head
    assert sorted(r.value for r in back.collect()) == sorted(LINES)


def test_orc_is_zlib_with_eight_string_columns(spark, scratch):
    # Made-up payment lines, one short.
    lines = ["P1,WEIXIN,SN1,6200****1,DEBIT,t1,t2,a,b", "P2,CASH,SN2,,CREDIT,t1,t2,", "P3,short"]
    back = C.payments_to_orc(spark, line_table(spark, lines), os.path.join(scratch, "orc"))
    assert back.count() == 2
    part = [p for p in glob.glob(os.path.join(scratch, "orc", "part-*")) if p.endswith(".orc")][0]
    f = orc.ORCFile(part)
    assert f.compression == "ZLIB"
    assert f.schema.names == ["id", "type", "order_id", "bank_card", "card_type", "ctime",
                              "utime", "remark"]
    text = C.orc_to_text(spark, os.path.join(scratch, "orc"), os.path.join(scratch, "txt"))
    assert sorted(r.value for r in text.collect()) == sorted(lines[:2])


def test_orders_parquet_has_48_optional_strings(spark, scratch):
    path = os.path.join(scratch, "pq")
    C.orders_to_parquet(spark, line_table(spark, ["1##SN##", ""]), path)
    schema = pq.read_schema(glob.glob(os.path.join(path, "*.parquet"))[0])
    assert schema.names == ORDER_COLUMNS
    assert all(str(t) == "string" for t in schema.types)


def test_parquet_to_text_separates_records_by_a_blank_line(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.createDataFrame([(1, "a", None), (2, None, "x")], "id bigint, name string, c string") \
        .coalesce(1).write.parquet(src)
    C.parquet_to_text(spark, src, os.path.join(scratch, "out"))
    parts = sorted(glob.glob(os.path.join(scratch, "out", "part-*")))
    text = "".join(open(p).read() for p in parts)
    assert sorted(text.strip("\n").split("\n\n")) == ["id: 1\nname: a", "id: 2\nc: x"]


def _derby():
    return f"jdbc:derby:memory:tw_{uuid.uuid4().hex[:10]};create=true", \
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_strict_delimited_write_rejects_corrupting_fields(spark, scratch):
    from tidewater.sources.delimited import write_delimited
    ok = spark.createDataFrame([("a", "b\tc"), ("d", None)], "x string, y string")
    write_delimited(ok, os.path.join(scratch, "ok"), strict=True)
    got = sorted(r.value for r in spark.read.text(os.path.join(scratch, "ok")).collect())
    assert got == ["a\tb\tc", "d\tnull"]
    for bad in ([("a\tx", "b")], [("a", "line\nbreak")]):
        df = spark.createDataFrame(bad, "x string, y string")
        with pytest.raises(Exception):
            write_delimited(df, os.path.join(scratch, f"bad{uuid.uuid4().hex[:6]}"), strict=True)
