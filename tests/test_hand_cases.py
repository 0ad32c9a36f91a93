"""Small cases with answers worked out by hand. All rows are made up for the tests."""

import pytest

from tests.rows import line_table, order_line
from tidewater.operators.aggregates import approx_distinct
from tidewater.plans import classifier
from tidewater.plans import orders as O
from tidewater.session import work_dir
from tidewater.sources.orders import parse_orders


def current(spark, *rows):
    return O.current_orders(parse_orders(line_table(spark, [order_line(**r) for r in rows])).valid)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_courier_delay_is_the_same_in_every_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = current(spark, {"order_sn": "A", "express_name": "fast", "order_time": "2020-03-08 01:00:00",
                               "actual_delivery_time": "2020-03-08 04:00:00"},
                       {"order_sn": "B", "express_name": "fast", "order_time": "2020-02-30 01:00:00",
                        "actual_delivery_time": "2020-03-08 04:00:00"})
        assert [tuple(r) for r in O.delivery_delay_by_courier(rows).collect()] == [("fast", 1, 3.0, 3.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_retention_counts_each_buyer_once_a_month(spark):
    rows = current(spark, *[{"order_sn": str(n), "buy_tel": tel, "ctime": f"{day} 10:00:00", "actual_amount": 2} for n, (tel, day) in
                            enumerate([("a", "2019-12-01"), ("a", "2020-02-03"), ("a", "2020-02-04"), ("b", "2019-12-31"),
                                       ("c", "2020-02-01"), ("", "2020-02-01"), ("b", "2020-13-01")])])
    assert {tuple(r) for r in O.buyer_retention_cohorts(rows).collect()} == {
        ("2019-12", 0, 2, 2, 1.0, 4.0), ("2019-12", 2, 1, 2, 0.5, 4.0), ("2020-02", 0, 1, 1, 1.0, 2.0)}


def test_a_rerun_order_batch_changes_nothing(spark):
    root = work_dir(spark, "rerun")
    lines = line_table(spark, [order_line(id=1, order_sn="A", ctime="2020-01-01 00:00:00"), "broken"])
    tables = [spark.read.parquet(O.upsert_orders(spark, lines, root + "/orders", root + "/bad")).collect() for _ in range(2)]
    assert tables[0] == tables[1] and len(tables[0]) == 1
    assert [r.value for r in spark.read.parquet(root + "/bad").collect()] == ["broken"]
    O.upsert_orders(spark, lines.limit(0), root + "/orders", root + "/bad")
    assert spark.read.parquet(O.latest_version(spark, root + "/orders")).count() == 1


def test_small_groups_are_counted_within_five_percent(spark):
    rows = spark.range(20_000 * 15).selectExpr("id % 20000 AS goods", "concat('tel', id) AS buyer")
    counts = rows.groupBy("goods").agg(approx_distinct("buyer").alias("n"))
    assert counts.where("abs(n - 15) > 0.75").count() == 0
    assert rows.where("goods = 1").selectExpr("CAST(NULL AS string) AS buyer").agg(approx_distinct("buyer")).first()[0] == 0


def test_classifier_takes_any_number_of_provinces(spark):
    rows = current(spark, *[{"order_sn": f"{n}", "province": f"province {n}", "is_err": n % 2} for n in range(1000)])
    scores, auc = classifier.train_and_score(rows, work_dir(spark, "provinces") + "/model")
    assert scores.count() == 200 and auc is not None
