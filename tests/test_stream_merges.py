"""Stream tables hold every batch once, whatever the order of batches and however often a job is stopped."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import spark_rows
from tests.rows import line_table, order_line, payment_line
from tidewater.streaming import jobs, tables
from tidewater.streaming.tables import ChangeTable, latest_table, totals_table


@pytest.mark.parametrize("compact_every", [2, 50])
def test_totals_count_a_rerun_batch_once(spark, tmp_path, compact_every):
    table = totals_table(str(tmp_path / "t"), "k string, n bigint", ["k"], ["n"])
    assert table.read(spark).collect() == []
    for batch_id, rows in enumerate([[("a", 1), ("b", 2)], [("a", 10), ("c", 3)], [], [("a", 100)]]):
        for _ in range(2):
            table.add(spark.createDataFrame(rows, "k string, n bigint"), batch_id, compact_every)
    assert {r.k: r.n for r in table.read(spark).collect()} == {"a": 111, "b": 2, "c": 3}
    folders = table.changes(spark).inputFiles()
    assert len({f.rsplit("/", 2)[1] for f in folders}) <= (1 if compact_every == 2 else 4)


def test_a_folder_left_incomplete_is_not_read(spark, tmp_path):
    table = totals_table(str(tmp_path / "t"), "k string, n bigint", ["k"], ["n"])
    table.add(spark.createDataFrame([("a", 1)], "k string, n bigint"), 0)
    next((tmp_path / "t").iterdir()).joinpath("_SUCCESS").unlink()
    assert table.read(spark).collect() == []


def test_latest_rows_do_not_depend_on_the_order_of_batches(spark, tmp_path):
    first, second = [("a", 1, "x"), ("b", 5, "y")], [("a", 3, "z"), ("b", 2, "w")]
    for name, batches in (("forwards", [first, second]), ("backwards", [second, first])):
        table = latest_table(str(tmp_path / name), "k string, seq bigint, v string", "k", ["seq"])
        for batch_id, rows in enumerate(batches):
            table.add(spark.createDataFrame(rows, table.schema), batch_id)
        assert sorted((r.k, r.seq, r.v) for r in table.read(spark).collect()) == [("a", 3, "z"), ("b", 5, "y")]


def _traffic(phone, n):
    return "\t".join(["1", phone, "ap", "ip", "host", "cat", *[str(n)] * 4, "200"])


# Made-up lines in two deliveries.
ORDERS = [[order_line(id=1, order_sn="A", actual_amount="2", ctime="2020-01-01 00:00:00"),
           order_line(id=2, order_sn="B", actual_amount="3", ctime="2020-01-02 00:00:00")],
          [order_line(id=3, order_sn="A", actual_amount="5", ctime="2020-01-01 00:00:00")]]
PAYMENTS = [[payment_line("p1", "WEIXIN", "A")], [payment_line("p2", "ALIPAY", "B"), payment_line("p3", "ALIPAY", "A")]]
STREAMS = {
    "traffic_stream_totals": [[[_traffic("1", 5), _traffic("2", 7)], [_traffic("1", 1)]]],
    "word_count_stream": [[["a b a"], ["b c"]]],
    "daily_sales_incremental": [ORDERS],
    "order_payment_stream_join": [ORDERS, PAYMENTS],
}


@pytest.mark.parametrize("job", STREAMS)
def test_a_job_stopped_within_a_batch_goes_on_without_loss(spark, tmp_path, monkeypatch, job):
    def run(name, stop_at):
        sources = [str(tmp_path / name / f"in{n}") for n in range(len(STREAMS[job]))]
        writes = []

        def stopping(self, rows, first, last):
            out = write(self, rows, first, last)
            writes.append(first)
            if len(writes) == stop_at:
                raise RuntimeError("stopped")
            return out

        for delivery in range(2):
            for source, lines in zip(sources, STREAMS[job], strict=True):
                (line_table(spark, lines[delivery], file=f"f{delivery}").coalesce(1).write.mode("append").parquet(source))
            for _ in range(2):
                with monkeypatch.context() as patch:
                    patch.setattr(ChangeTable, "_write", stopping)
                    try:
                        result = getattr(jobs, job)(spark, *sources, str(tmp_path / name / "out"), str(tmp_path / name / "progress"))
                        break
                    except StreamingQueryException:
                        assert len(writes) == stop_at
        assert len(writes) >= stop_at
        return sorted(map(str, spark_rows(result)))

    write = tables.ChangeTable._write
    per_batch = {"daily_sales_incremental": 2, "order_payment_stream_join": 3}.get(job, 1)
    whole = run("whole", 0)
    assert whole and run("stopped", per_batch + 1) == whole


@pytest.mark.parametrize("job", ["orders_stream_ingest", *STREAMS])
def test_waiting_files_are_taken_up_together(spark, tmp_path, job):
    """However many files wait, a run starts one batch, with the rows of one batch per file."""
    deliveries = STREAMS.get(job, [ORDERS])
    sources = [str(tmp_path / f"in{n}") for n in range(len(deliveries))]
    for source, files in zip(sources, deliveries, strict=True):
        for n, lines in enumerate(files):
            line_table(spark, lines, file=f"f{n}").coalesce(1).write.mode("append").parquet(source)

    def run(name, **limit):
        rows = spark_rows(getattr(jobs, job)(spark, *sources, str(tmp_path / name), str(tmp_path / f"{name}-progress"), **limit))
        batches = [f for f in (tmp_path / f"{name}-progress" / "commits").iterdir() if f.name.isdigit()]
        return sorted(map(str, rows)), len(batches)

    together, batches = run("together")
    assert together and batches == 1
    assert run("singly", max_files=1) == (together, 2)
