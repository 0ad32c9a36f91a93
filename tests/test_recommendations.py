"""Recommendations to buyers: which goods may appear, and how well they foresee the held-out orders."""

import os

from tidewater.plans.orders import current_orders_of
from tidewater.plans.recommendations import goods_recommendations
from tidewater.session import work_dir
from tidewater.sources.fs import exists

SCHEMA = "buy_tel string, id long, order_sn string, goods_id long"


def run(spark, current):
    path = os.path.join(work_dir(spark, "recommendations_test"), "model")
    found, shares = goods_recommendations(current, path)
    assert shares["buyers"] == 0 or exists(spark, path)
    return found.collect(), shares


def test_small_cases(spark):
    # Phones are made up. a's last order (greatest id, then order_sn) is held out: goods 9.
    rows = [("a", 1, "1", 5), ("a", 7, "2", 6), ("a", 7, "3", 9), ("b", 2, "4", 5), ("b", 3, "5", 5), ("c", 4, "6", 7), ("", 5, "7", 8)]
    rows += [("many", 100 + n, f"m{n}", 1000 + n) for n in range(61)]
    found, shares = run(spark, spark.createDataFrame(rows, SCHEMA))
    goods = {5, 6, 7, *range(1000, 1060)}
    by_buyer = {tel: [(r["rank"], r.goods_id) for r in found if r.buy_tel == tel] for tel in {r.buy_tel for r in found}}
    assert {tel: len(rows) for tel, rows in by_buyer.items()} == {"a": 10, "b": 10, "c": 10, "many": 3}
    for tel, bought in {"a": {5, 6}, "b": {5}, "c": {7}, "many": set(range(1000, 1060))}.items():
        ranks, items = zip(*sorted(by_buyer[tel]), strict=True)
        assert ranks == tuple(range(1, len(ranks) + 1)) and len(set(items)) == len(items) and set(items) <= goods - bought
    assert shares == {"buyers": 2, "recommended": 0.0, "most popular": 0.0}  # b bought the held-out goods before
    assert run(spark, spark.createDataFrame([], SCHEMA))[0] == []


def test_foresees_held_out_orders(spark, data_root):
    current = current_orders_of(spark, os.path.join(data_root, "sf0.1"), ["buy_tel", "id", "goods_id"])
    found, shares = run(spark, current)
    assert shares["buyers"] >= 100 and shares["recommended"] >= 0.9 * shares["most popular"] > 0.1
    assert len(found) == len({(r.buy_tel, r["rank"]) for r in found}) == len({(r.buy_tel, r.goods_id) for r in found})
