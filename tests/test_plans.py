"""Physical plans and properties: bounded top-k, no Python evaluation in the SQL-expressible
jobs, pushed-down partition filters, counters that add up, and results that do not depend on
the number of shuffle partitions."""

import os
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, spark_rows
from tests.rows import line_table, order_line, payment_line
from tidewater.operators.sequence import global_positions, group_sequence
from tidewater.plans import orders as O
from tidewater.plans import payments as P
from tidewater.plans import text as TX
from tidewater.session import work_dir
from tidewater.sources.ingest import read_ingested
from tidewater.sources.orders import parse_orders
from tidewater.sources.delimited import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_amounts_is_a_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(O.top_order_amounts_job(spark, sf001))


@pytest.mark.parametrize("job", [O.daily_sales_job, O.order_upsert_job, P.payment_order_join_job,
                                 TX.word_count_job,
                                 O.order_file_quality_report_job])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_ingest_counters_add_up_and_quarantine_is_pruned(spark, sf001):
    ingested = parse_orders(read_table(spark, sf001, "order_lines"))
    path = work_dir(spark, "counters")
    counts = ingested.write(path)
    assert counts["read"] == counts["accepted"] + counts["rejected"]
    valid, rejected = read_ingested(spark, path, ["order_sn"])
    assert valid.count() == counts["accepted"] and rejected.count() == counts["rejected"]
    scan = [n for n in _plan(valid).split("\n") if "FileScan" in n][0]
    assert "PartitionFilters: [" in scan and "ingest_status" in scan.split("PartitionFilters")[1]


def test_results_do_not_depend_on_partition_count(spark, sf001):
    want = spark_rows(O.daily_order_stats_job(spark, sf001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        got = spark_rows(O.daily_order_stats_job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_rows_equal(got, want)


def test_monthly_totals_equal_daily_totals(spark, sf001):
    rows = O.sales_rollup_chain_job(spark, sf001).collect()
    by_month = {}
    for r in rows:
        if r.grain == "day":
            by_month[r.period[:7]] = by_month.get(r.period[:7], 0.0) + r.total_amount
    months = {r.period: r.total_amount for r in rows if r.grain == "month"}
    assert set(months) == set(by_month)
    assert all(abs(months[m] - by_month[m]) < 1e-6 for m in months)


def test_positions_and_sequences_with_a_heavy_key(spark):
    # One key holds most rows, so it spans several range partitions.
    rows = [("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    pos = {(r.k, r.v): r.position for r in global_positions(df, ["k", "v"], "position").collect()}
    assert sorted(pos.values()) == list(range(1, 541))
    ordered = sorted(rows)
    assert all(pos[row] == i + 1 for i, row in enumerate(ordered))
    seq = group_sequence(df, ["k"], ["v"], "n", "last").collect()
    hot = sorted((r.v, r.n, r.last) for r in seq if r.k == "hot")
    assert [n for _, n, _ in hot] == list(range(1, 501))
    assert [v for v, _, last in hot if last] == [499]


def test_each_order_is_in_one_day_folder_after_orders_arrive_and_change_day(spark, tmp_path):
    from tests.rows import line_table, order_line
    # Made-up orders: A stays, B and D move to another day (D leaves its day empty), C arrives.
    first = [order_line(order_sn="A", ctime="2020-01-01 00:00:00"), order_line(order_sn="B", ctime="2020-01-02 00:00:00"),
             order_line(order_sn="D", ctime="2020-01-03 00:00:00"), order_line(order_sn="E", ctime="2020-01-04 00:00:00")]
    second = [order_line(order_sn="B", ctime="2020-01-01 09:00:00"), order_line(order_sn="C", ctime="2020-01-02 00:00:00"),
              order_line(order_sn="D", ctime="no time")]
    table, days = str(tmp_path / "orders"), tmp_path / "days"
    before = spark.read.parquet(O.upsert_orders(spark, line_table(spark, first, file="1"), table))
    O.write_orders_by_day(before, str(days))
    untouched = sorted(p.name for p in (days / "day=2020-01-04").iterdir())
    after = spark.read.parquet(O.upsert_orders(spark, line_table(spark, second, file="2"), table))
    for _ in range(2):  # a repeated call changes nothing
        O.write_orders_by_day(after, str(days), before)
        assert sorted((r.day, r.order_sn) for r in O.read_orders_by_day(spark, str(days)).collect()) == [
            ("2020-01-01", "A"), ("2020-01-01", "B"), ("2020-01-02", "C"), ("2020-01-04", "E"), ("invalid", "D")]
    assert sorted(p.name for p in (days / "day=2020-01-04").iterdir()) == untouched


def test_daily_table_is_written_sorted_with_plain_totals(spark, sf001):
    import glob
    from tidewater.plans.orders import daily_totals, read_period_table, valid_orders
    path = work_dir(spark, "daily_text")
    O.write_period_table(daily_totals(valid_orders(spark, sf001)), "day", path)
    lines = []
    for part in sorted(glob.glob(os.path.join(path.removeprefix("file:"), "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    days = [ln.split("\t")[0] for ln in lines]
    assert days == sorted(days) and len(days) == len(set(days))
    totals = [ln.split("\t")[1] for ln in lines]
    assert not any(t.endswith("0") and "." in t for t in totals)
    assert not any(t.endswith(".") for t in totals)
    back = {r.day: r.total for r in read_period_table(spark, path, "day").collect()}
    want = {r.day: r.total for r in daily_totals(valid_orders(spark, sf001)).collect()}
    assert back == want


def test_upserts_survive_reruns_and_any_batching(spark, sf001):
    import tempfile
    from pyspark.sql import functions as F
    from tidewater.plans.orders import latest_version, upsert_orders
    lines = read_table(spark, sf001, "order_lines")
    cut = sorted(r.file for r in lines.select("file").distinct().collect())[300]
    first, second = lines.where(F.col("file") < cut), lines.where(F.col("file") >= cut)
    root = tempfile.mkdtemp(prefix="tidewater-upsert-")
    for batch in (first, second, second):
        upsert_orders(spark, batch, os.path.join(root, "batched"))
    upsert_orders(spark, lines, os.path.join(root, "whole"))
    batched = spark.read.parquet(latest_version(spark, os.path.join(root, "batched")))
    whole = spark.read.parquet(latest_version(spark, os.path.join(root, "whole")))
    assert_rows_equal(spark_rows(batched), spark_rows(whole))

    from tidewater.plans.payments import upsert_payments
    pays = read_table(spark, sf001, "payment_lines")
    pcut = sorted(r.file for r in pays.select("file").distinct().collect())[300]
    p1, p2 = pays.where(F.col("file") < pcut), pays.where(F.col("file") >= pcut)
    a, b, c = (os.path.join(root, n) for n in ("p1", "p2", "p3"))
    upsert_payments(spark, p1, None, a)
    upsert_payments(spark, p2, a, b)
    upsert_payments(spark, p2, b, c)
    w = os.path.join(root, "pw")
    upsert_payments(spark, pays, None, w)
    assert_rows_equal(spark_rows(spark.read.parquet(c)), spark_rows(spark.read.parquet(w)))


def test_refund_share_counts_each_order_once_in_its_latest_state(spark):
    # Made-up orders: A is paid first and refunding in a later line; B has an empty after-sales
    # state, so its line is rejected and it is no current order; C is finished but under
    # after-sales; E is plainly finished; D is another goods.
    lines = [order_line(id=1, order_sn="A", goods_id=7, state="PAID", actual_amount="5"),
             order_line(id=2, order_sn="B", goods_id=7, state="FINISHED", after_sales_state="",
                        actual_amount="2"),
             order_line(id=5, order_sn="E", goods_id=7, state="FINISHED", actual_amount="3"),
             order_line(id=3, order_sn="C", goods_id=7, state="FINISHED", after_sales_state="1",
                        actual_amount="1.25"),
             order_line(id=4, order_sn="D", goods_id=8, state="REFUNDING", actual_amount="4"),
             order_line(id=1, order_sn="A", goods_id=7, state="REFUNDING", actual_amount="5")]
    current = O.current_orders(parse_orders(line_table(spark, lines)).valid)
    got = {r["goods_id"]: r.asDict() for r in O.refund_share_by_goods(current).collect()}
    assert got[7] == {"goods_id": 7, "orders": 3, "refund_orders": 2, "refund_share": 2 / 3,
                      "refund_amount": 6.25}
    assert got[8] == {"goods_id": 8, "orders": 1, "refund_orders": 1, "refund_share": 1.0,
                      "refund_amount": 4.0}


def test_orders_of_one_payment_are_spread_and_shuffled_once(spark):
    # Made-up lines: a third of the orders name one payment; every line comes twice.
    lines = [order_line(id=n, order_sn=f"o{n}", pay_id="hot" if n % 3 == 0 else f"p{n}") for n in range(3000)] * 2
    orders = parse_orders(line_table(spark, lines)).valid
    payments = P.parse_payments(line_table(spark, [payment_line("hot", "CASH", "x"), *[payment_line(f"p{n}", "CASH", "x") for n in range(3000)]])).valid
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {key: spark.conf.get(key) for key in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        plain, spread = P.payment_lookup_join(orders, payments), P.payment_lookup_join(orders, payments, ["hot"])
        assert _plan(spread).count("Exchange hashpartitioning(pay_id") == 1
        assert _plan(spread).count("Exchange") == 3  # payments: their latest lines, then the join
        sizes = [r[1] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == 8 and max(sizes) < 2 * median(sizes)
        assert sorted(r.order_sn for r in spread.collect()) == sorted(r.order_sn for r in plain.collect()) == sorted({f"o{n}" for n in range(3000)})
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
