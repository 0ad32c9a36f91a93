"""Invented cases with known answers: statistics, sales by period, top amounts, both joins, word
counts, records and parsing edge cases. Every input row here is made up for the test."""

import pytest
from pyspark.sql import functions as F

from tests.rows import line_table, order_line, payment_line
from tidewater.plans import orders as O
from tidewater.plans import payments as P
from tidewater.plans import text as TX
from tidewater.plans.conversions import orders_as_strings
from tidewater.sources.orders import parse_orders
from tidewater.sources.payments import parse_payments

ORDERS = [
    dict(id=1, order_sn="SN1", actual_amount="100.0", pay_id="P1", ctime="2020-01-01 08:00:00"),
    dict(id=2, order_sn="SN2", actual_amount="250.5", pay_id="P2", ctime="2020-01-01 23:59:59"),
    dict(id=3, order_sn="SN3", actual_amount="250.5", pay_id="P3", ctime="2020-01-31 00:00:00"),
    dict(id=4, order_sn="SN4", actual_amount="40.0", pay_id="P9", ctime="2020-02-01 12:00:00"),
    dict(id=5, order_sn="SN5", actual_amount="75.25", pay_id="P5", ctime="2020-02-01"),
    dict(id=6, order_sn="SN6", actual_amount="10.0", pay_id="P6", ctime="2020-13-45 99:00:00"),
    dict(id=7, order_sn="SN7", actual_amount="-5.0", pay_id="", ctime="2020-02-02 01:02:03"),
]
PAYMENTS = [("P1", "WEIXIN", "SN1"), ("P2", "ALIPAY", "SN2"), ("P3", "CASH", "SN3"),
            ("P4", "ALIPAY_HK", "SN4"), ("P5", "WEIXIN", "SN5"), ("P8", "WEIXIN", "SN8")]


@pytest.fixture(scope="module")
def orders(spark):
    return parse_orders(line_table(spark, [order_line(**o) for o in ORDERS])).valid


@pytest.fixture(scope="module")
def payments(spark):
    return parse_payments(line_table(spark, [payment_line(*p) for p in PAYMENTS])).valid


def test_amount_statistics(orders):
    row = O.order_amount_stats(orders).collect()[0]
    assert (row.max_amount, row.min_amount, row.sum_amount, row["count"]) == (250.5, -5.0, 721.25, 7)
    assert row.avg_amount == pytest.approx(103.03571428571429)
    assert O.order_amount_avg(orders).collect()[0][0] == pytest.approx(103.03571428571429)


def test_daily_and_monthly_sales(orders):
    daily = {r.day: float(r.total) for r in O.daily_totals(orders).collect()}
    assert daily == {"2020-01-01": 350.5, "2020-01-31": 250.5, "2020-02-01": 40.0,
                     "2020-02-02": -5.0, "2020-13-45": 10.0}
    monthly = {r.month: float(r.total) for r in O.monthly_from_daily(O.daily_totals(orders)).collect()}
    assert monthly == {"2020-01": 601.0, "2020-02": 35.0, "2020-13": 10.0}


def test_top_distinct_amounts_in_order(orders):
    got = [tuple(r) for r in O.top_order_amounts(orders).collect()]
    assert got == [("SN3", 250.5), ("SN1", 100.0), ("SN5", 75.25), ("SN4", 40.0), ("SN6", 10.0)]


def test_lookup_join_uses_payment_id(orders, payments):
    got = {(r.order_sn, r.payment_order_id) for r in P.payment_lookup_join(orders, payments).collect()}
    assert got == {("SN1", "SN1"), ("SN2", "SN2"), ("SN3", "SN3"), ("SN5", "SN5")}


def test_order_join_uses_order_number_and_type_prefix(orders, payments):
    got = {(r.order_sn, r.payment_type) for r in P.payment_order_join(orders, payments).collect()}
    assert got == {("SN1", "WEIXIN"), ("SN2", "ALIPAY"), ("SN4", "ALIPAY_HK"), ("SN5", "WEIXIN")}


def test_lookup_join_last_payment_wins_and_repeats_collapse(spark):
    lines = [order_line(id=1, order_sn="SN1", pay_id="P1")] * 2
    orders = parse_orders(line_table(spark, lines)).valid
    pays = parse_payments(line_table(spark, [payment_line("P1", "CASH", "SN1"),
                                             payment_line("P1", "WEIXIN", "SN1")])).valid
    got = P.payment_lookup_join(orders, pays).collect()
    assert len(got) == 1 and got[0].payment_type == "WEIXIN"


def test_order_join_keeps_greatest_payment_id(spark):
    orders = parse_orders(line_table(spark, [order_line(id=1, order_sn="SN1")])).valid
    pays = parse_payments(line_table(spark, [payment_line("P2", "WEIXIN", "SN1"),
                                             payment_line("P1", "ALIPAY", "SN1"),
                                             payment_line("P9", "weixin", "SN1"),
                                             payment_line("P8", " ALIPAY", "SN1")])).valid
    got = P.payment_order_join(orders, pays).collect()
    assert [(r.order_sn, r.payment_type) for r in got] == [("SN1", "WEIXIN")]


WORDS = ["red blue red", "  red  Blue ", "", "   ", "\tblue"]


def test_word_counts(spark):
    lines = line_table(spark, WORDS)
    assert {r.word: r["count"] for r in TX.word_count(lines).collect()} == \
        {"": 3, "Blue": 1, "blue": 2, "red": 3}
    assert {r.word: r["count"] for r in TX.word_count_untrimmed(lines).collect()} == \
        {"": 4, "\tblue": 1, "Blue": 1, "blue": 1, "red": 3}


def test_record_scan_keeps_line_breaks_and_drops_empty_tail(spark):
    files = spark.createDataFrame([("p", "a\nb@@c@@"), ("q", "@@x\r\ny"), ("r", "")],
                                  "path string, body string")
    got = sorted(tuple(r) for r in TX.record_scan(files).collect())
    assert got == [("p", 0, "a\nb"), ("p", 1, "c"), ("q", 0, ""), ("q", 1, "x\r\ny")]


def test_time_shapes(spark):
    times = ["2020-01-01 00:00:00", "2020-01-01 00:00:00.5", "2020-01-01T00:00:00",
             "2020-01-01 00:00:00 ", "2020/01/01 00:00:00", "", "2024-02-30 25:61:00"]
    lines = [order_line(id=i, order_sn=f"S{i}", actual_amount="1", ctime=t)
             for i, t in enumerate(times)]
    days = {r.day for r in O.daily_totals(parse_orders(line_table(spark, lines)).valid).collect()}
    assert days == {"2020-01-01", "2024-02-30"}


def test_order_validity_rules(spark):
    lines = [
        order_line(id=1, order_sn="A", actual_amount=" 1.5e2 "),       # exponent, spaces: valid
        order_line(id=2, order_sn="B", actual_amount="N/A"),            # not a number
        order_line(id=3, order_sn="C", actual_amount=""),               # empty amount
        order_line(id=4, order_sn="D", goods_count="1.0"),              # int with a fraction
        order_line(id="99999999999999999999", order_sn="E"),            # id overflows 64 bits
        order_line(id=6, order_sn="F", actual_amount="inf"),            # not finite
        "1##x##y",                                                      # short line
        "",                                                             # empty line
        order_line(id=9, order_sn="G", remark="a##b"),                  # '##' kept in remark
    ]
    parsed = parse_orders(line_table(spark, lines))
    valid = {r.order_sn: r for r in parsed.valid.collect()}
    assert set(valid) == {"A", "G"}
    assert valid["A"].actual_amount == 150.0
    assert valid["G"].remark == "a##b"
    assert parsed.rejected.count() == 7


def test_orders_as_strings_null_rule(spark):
    line = order_line(id=1, order_sn="S", state="").rsplit("##", 1)[0] + "##"
    row = orders_as_strings(line_table(spark, [line, ""])).collect()
    full = [r for r in row if r.id == "1"][0]
    assert full.state == "" and full.remark is None
    empty = [r for r in row if r.id == ""][0]
    assert empty.order_sn is None


def test_amount_statistics_on_negatives_and_empty(spark):
    lines = [order_line(id=1, order_sn="A", actual_amount="-3"),
             order_line(id=2, order_sn="B", actual_amount="-1")]
    row = O.order_amount_stats(parse_orders(line_table(spark, lines)).valid).collect()[0]
    assert (row.max_amount, row.min_amount) == (-1.0, -3.0)
    empty = O.order_amount_stats(parse_orders(line_table(spark, ["x"])).valid).collect()[0]
    assert empty["count"] == 0 and empty.max_amount is None and empty.avg_amount is None
