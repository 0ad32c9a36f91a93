"""Jobs without a SQL statement, checked against plain-Python computations over the same rows:
connected components, record word counts, approximate statistics and the classifier."""

import collections
import re

import pytest

from tests.compare import duck
from tests.rows import line_table, order_line, payment_line
from tidewater.plans import classifier as ML
from tidewater.plans import orders as O
from tidewater.plans import payments as P
from tidewater.plans import text as TX
from tidewater.operators.components import bipartite_components
from tidewater.plans.orders_sql import CURRENT_ORDERS, SHAPED_CTIME, VALID_ORDERS
from tidewater.plans.payments_sql import CURRENT_PAYMENTS
from tidewater.sources.orders import parse_orders
from tidewater.sources.payments import parse_payments


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _expected_clusters(orders, cards):
    by_value = collections.defaultdict(list)
    for sn, buy, cons in orders:
        for v in (buy, cons):
            if v:
                by_value["tel:" + v].append(sn)
    for sn, card in cards:
        if card:
            by_value["card:" + card].append(sn)
    links = [(g[0], x) for g in by_value.values() for x in g[1:]]
    return _components([o[0] for o in orders], links)


def test_identity_clusters_small(spark):
    # Made-up orders: A-B share a buyer phone, B-C share a card, C's consignee phone equals D's
    # buyer phone, E stands alone.
    lines = [order_line(id=1, order_sn="A", buy_tel="t1", consignee_tel="x1"),
             order_line(id=2, order_sn="B", buy_tel="t1", consignee_tel="x2"),
             order_line(id=3, order_sn="C", buy_tel="t3", consignee_tel="t4"),
             order_line(id=4, order_sn="D", buy_tel="t4", consignee_tel=""),
             order_line(id=5, order_sn="E", buy_tel="", consignee_tel="")]
    pays = [payment_line("P1", "CASH", "B", card="c1"), payment_line("P2", "CASH", "C", card="c1"),
            payment_line("P3", "CASH", "E", card="")]
    orders = O.current_orders(parse_orders(line_table(spark, lines)).valid)
    payments = P.current_payments(parse_payments(line_table(spark, pays)).valid)
    got = {r.order_sn: (r.cluster, r.cluster_size)
           for r in P.order_identity_clusters(orders, payments).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4), "E": ("E", 1)}


@pytest.mark.parametrize("hot_min_rows", [1, 10**9])
def test_components_with_a_heavy_attribute_and_a_long_chain(spark, hot_min_rows):
    # Made-up graph: items 0-99 share one attribute, 100-160 form a chain through pairwise
    # attributes, 161-199 stand alone; with hot_min_rows=1 every shared key is salted.
    nodes = [f"i{n:03d}" for n in range(200)]
    edges = [(nodes[n], "heavy") for n in range(100)]
    edges += [(nodes[n], f"c{n}") for n in range(100, 160)]
    edges += [(nodes[n + 1], f"c{n}") for n in range(100, 160)]
    edges += [(nodes[5], "heavy"), (nodes[170], "lonely")]
    links = [(a, b) for (a, x) in edges for (b, y) in edges if x == y and a < b]
    want = {n: c for n, (c, _) in _components(nodes, links).items()}
    items = spark.createDataFrame([(n,) for n in nodes], "item string")
    got = bipartite_components(items, spark.createDataFrame(edges, "item string, attr string"),
                               hot_min_rows=hot_min_rows, salts=4)
    assert {r.item: r.component for r in got.collect()} == want


def test_identity_clusters_match_union_find(spark, sf001):
    orders = duck(sf001, f"WITH {CURRENT_ORDERS} SELECT order_sn, buy_tel, consignee_tel "
                         "FROM current_orders")
    cards = duck(sf001, f"WITH {CURRENT_ORDERS}, {CURRENT_PAYMENTS} SELECT o.order_sn, p.bank_card "
                        "FROM current_orders o JOIN current_payments p ON p.order_id = o.order_sn")
    want = _expected_clusters(orders, cards)
    got = {r.order_sn: (r.cluster, r.cluster_size)
           for r in P.order_identity_clusters_job(spark, sf001).collect()}
    assert got == want


def test_record_word_count_matches_python(spark, sf001):
    bodies = duck(sf001, "SELECT path, body FROM message_files")
    count, records = collections.Counter(), collections.Counter()
    for _, body in bodies:
        pieces = body.split("@@")
        if pieces and pieces[-1] == "":
            pieces = pieces[:-1]
        for rec in pieces:
            words = [w for w in re.split(r"\s+", rec) if w]
            count.update(words)
            records.update(set(words))
    got = {r.word: (r["count"], r.records) for r in TX.record_word_count_job(spark, sf001).collect()}
    assert got == {w: (count[w], records[w]) for w in count}


def test_quantiles_within_rank_error(spark, sf001):
    amounts = collections.defaultdict(list)
    for month, a in duck(sf001, f"WITH {VALID_ORDERS} SELECT substr(ctime, 1, 7), actual_amount "
                                f"FROM valid_orders WHERE {SHAPED_CTIME}"):
        amounts[month].append(a)
    rows = O.approx_amount_quantiles_monthly_job(spark, sf001).collect()
    assert {r.month for r in rows} == set(amounts)
    for r in rows:
        xs = sorted(amounts[r.month])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, f"{v} is not an amount of {r.month}"
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_classifier_scores_every_held_out_order(spark, sf001):
    held = {r[0] for r in duck(sf001, f"WITH {CURRENT_ORDERS} SELECT order_sn FROM current_orders "
                                      "WHERE regexp_matches(order_sn, '[01]$')")}
    rows = ML.abnormal_order_classifier_job(spark, sf001).collect()
    assert {r.order_sn for r in rows} == held and len(rows) == len(held)
    assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_classifier_held_out_auc_at_sf01(spark, data_root):
    sf01 = data_root + "/sf0.1"
    abnormal = duck(sf01, f"WITH {CURRENT_ORDERS} SELECT count(*) FROM current_orders "
                          "WHERE regexp_matches(order_sn, '[01]$') AND is_err = 1")[0][0]
    from tidewater.plans.orders import current_orders_of
    from tidewater.session import work_dir
    scores, auc = ML.train_and_score(current_orders_of(spark, sf01),
                                     work_dir(spark, "classifier_test") + "/model")
    assert scores.count() > 0
    if abnormal >= 100:
        assert auc is not None and auc >= 0.65
