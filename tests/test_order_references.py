"""Hand-worked cases of baskets, the search index, pseudonyms, the catalogue comparison and the order mart. Phones,
orders and products are made up."""

import hashlib
import hmac
import math
import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.rows import line_table, order_line, payment_line
from tidewater.plans import baskets, mart, pseudonyms, search
from tidewater.plans.orders import current_orders
from tidewater.plans.payments import current_payments
from tidewater.session import work_dir
from tidewater.sources.orders import parse_orders
from tidewater.sources.payments import parse_payments

PRODUCTS = "id long, name string, model string, color string, price decimal(12,2)"


def test_baskets(spark):
    # 10 buyers. Goods 1 and 2 are bought together by two of them, 1 and 3 by one; b buys 2 twice.
    bought = [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 2), ("c", 1), ("c", 3), ("", 1), ("", 3), *[(f"x{n}", 4) for n in range(7)]]
    orders = spark.createDataFrame(bought, "buy_tel string, goods_id long")
    rows = [tuple(row) for row in baskets.goods_bought_together(orders, "0.2").collect()]
    assert rows == [(1, 2, 2, pytest.approx(2 * 10 / (3 * 2)))]
    assert baskets.goods_bought_together(orders, "0.1").count() == 2
    assert baskets.goods_bought_together(orders.limit(0)).count() == 0


def test_search_index(spark):
    lines = line_table(spark, ["blue  sky Blue ", "sky\t", "", "red sky"], files=["a", "b", "c", "a"])
    path = os.path.join(work_dir(spark, "search_test"), "index")
    search.write_index(search.text_search_index(lines), path)
    found = {(r.word, r.file): (r["count"], r.weight) for r in spark.read.parquet(path).collect()}
    rare, common = math.log(3), math.log(3 / 2)
    assert found == {("blue", "a"): (1, pytest.approx(rare)), ("Blue", "a"): (1, pytest.approx(rare)), ("red", "a"): (1, pytest.approx(rare)),
                     ("sky", "a"): (2, pytest.approx(2 * common)), ("sky", "b"): (1, pytest.approx(common))}
    assert [r.file for r in search.search(spark, path, ["sky", "red"]).collect()] == ["a", "b"]


def test_pseudonyms(spark):
    current = current_orders(parse_orders(line_table(spark, [
        order_line(order_sn="1", buy_tel="555", consignee_tel="556", buy_msg="private"),
        order_line(order_sn="2", buy_tel="556", consignee_tel="")])).valid)
    export = pseudonyms.orders_pseudonymized(current, b"first secret")
    one, two = export.orderBy("order_sn").collect()
    assert one.buyer == hmac.new(b"first secret", b"555", hashlib.sha256).hexdigest()
    assert one.recipient == two.buyer != one.buyer and two.recipient is None
    assert "private" not in str(one) and "buy_tel" not in export.columns
    assert pseudonyms.orders_pseudonymized(current, b"other").first().buyer not in {one.buyer, two.buyer}
    plan = export._jdf.queryExecution().toString()
    assert "first secret" not in plan and b"first secret".hex() not in plan.lower()
    with pytest.raises(ValueError):
        pseudonyms.orders_pseudonymized(current, b"")


ORDERS = [order_line(order_sn="A", goods_id=1, pay_id="p1", actual_amount=5, state="old"), "short##line",
          order_line(order_sn="A", goods_id=1, pay_id="p1", actual_amount=6, state="new"),
          order_line(order_sn="B", goods_id=7, pay_id="p1"), order_line(order_sn="C", goods_id=1), order_line(order_sn="D", goods_id=7, pay_id="p9")]
PAYMENTS = [payment_line("p1", "CASH", "A"), payment_line("p2", "ALIPAY", "A"), payment_line("p1", "WEIXIN", "A"), "bad", payment_line("", "X", "C")]


def test_mart_from_files(spark, tmp_path):
    for name, text in (("orders", "﻿" + "\r\n".join(ORDERS[:3]) + "\r" + "\n".join(ORDERS[3:])), ("payments", "\n".join(PAYMENTS))):
        (tmp_path / name).mkdir()
        (tmp_path / name / "1.txt").write_bytes(text.encode())
    products = spark.createDataFrame([(1, "Lamp", None, None, Decimal("9.50"))], PRODUCTS)
    rows = mart.order_mart_from_files(spark, str(tmp_path / "orders"), str(tmp_path / "payments"), products).collect()
    assert {(r.order_sn, r.state, r.product_name, r.list_price, r.actual_amount, r.payments, r.payment_type) for r in rows} == {
        ("A", "new", "Lamp", Decimal("9.50"), 6.0, 2, "WEIXIN"), ("B", "", None, None, 0.0, 0, "WEIXIN"),
        ("C", "", "Lamp", Decimal("9.50"), 0.0, 1, None), ("D", "", None, None, 0.0, 0, None)}
    with pytest.raises(AnalysisException):
        mart.order_mart_from_files(spark, str(tmp_path / "orders"), str(tmp_path / "absent"), products)


def test_reference_audit(spark):
    rows = mart.order_reference_audit(current_orders(parse_orders(line_table(spark, ORDERS)).valid),
                                      current_payments(parse_payments(line_table(spark, PAYMENTS)).valid),
                                      spark.createDataFrame([(1, "Lamp", None, None, None)], PRODUCTS)).collect()
    assert {tuple(row) for row in rows} == {("B", "unknown_product", "7", None), ("D", "unknown_product", "7", None),
                                            ("B", "other_payment", "p1", "A"), ("D", "unknown_payment", "p9", None)}
