"""Sessions and last visits where one phone fills several partitions, against plain Python. All rows are made up."""

import random

import pytest

from tidewater.plans.visits import order_last_visit, traffic_sessions

VISITS = "file string, line long, ts_millis long, phone string, host string, category string, up_bytes int, down_bytes int"


@pytest.fixture(params=[1, 4, 13])
def parted(spark, request):
    """A session whose sorts keep all their partitions, also small ones."""
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def visits(draw, count, span):
    return [("f", line, draw.choice([None, *[draw.randrange(span)] * 20]), draw.choice(["a", "a", "a", "a", "b", "", "c"]),
             draw.choice("xyz"), "k", 2_000_000_000, line) for line in range(count)]


@pytest.mark.parametrize("span", [20, 3000])
def test_sessions(parted, span):
    rows = visits(random.Random(span), 150, span)
    want, open_ = [], {}
    for _, _, time, phone, host, _, up, down in sorted((row for row in rows if row[2] is not None), key=lambda row: row[2]):
        if phone not in open_ or time - open_[phone][1] > 10:
            open_[phone] = [time, time, 0, set(), 0, 0]
            want.append((phone, open_[phone]))
        found = open_[phone]
        found[1], found[2], found[4], found[5] = time, found[2] + 1, found[4] + up, found[5] + down
        found[3].add(host)
    got = sorted(tuple(row) for row in traffic_sessions(parted.createDataFrame(rows, VISITS), pause=10).collect())
    assert got == sorted((phone, s[0], s[1], s[2], len(s[3]), s[4], s[5]) for phone, s in want)


def test_last_visit(parted):
    draw = random.Random(8)
    rows = [(*row[:2], None if row[2] is None else 1_700_000_000_000 + 1000 * row[2], *row[3:4], f"h{row[1]}", *row[5:])
            for row in visits(draw, 120, 50)]
    orders = [(str(n), draw.choice(["a", "a", "b", "", "d"]), f"2023-11-14 22:13:{draw.randrange(15, 60)}") for n in range(60)]
    orders += [("odd", "a", "2023-02-30 10:00:00"), ("early", "a", "2001-01-01 00:00:00")]
    want = []
    for order, phone, time in orders[:-2] + orders[-1:]:
        at = 0 if order == "early" else 1_700_000_000_000 + 1000 * (int(time[-2:]) - 20)
        seen = [(row[2], row[1], row[4]) for row in rows if phone and row[3] == phone and row[2] is not None and row[2] <= at]
        want.append((order, max(seen)[2], "k", max(seen)[0]) if seen else (order, None, None, None))
    found = order_last_visit(parted.createDataFrame(orders, "order_sn string, buy_tel string, order_time string"),
                             parted.createDataFrame(rows, VISITS))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert sum(row[1] is not None for row in want) > 20
