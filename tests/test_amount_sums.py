"""Amount totals against hand-computed answers."""

import pytest

from tests.rows import line_table, order_line
from tidewater.operators.aggregates import exact_sum
from tidewater.plans import orders as O
from tidewater.session import work_dir
from tidewater.sources.orders import parse_orders


@pytest.mark.parametrize("amounts, total", [
    ([0.1, 0.2], 0.3),
    ([1e30, 5.0, 4e-10], 1e30),
    ([5.0, 4e-10], 5.0000000004),
    ([1e20, -1e20, 2.5], 2.5),
    ([None, 7.25], 7.25),
    ([None], None),
])
def test_no_amount_is_left_out(spark, amounts, total):
    rows = spark.createDataFrame([(a,) for a in amounts], "amount double")
    assert rows.agg(exact_sum("amount")).first()[0] == total


def test_stored_daily_and_monthly_tables_keep_every_amount(spark):
    amounts = {"2020-01-01": ["0.1", "0.2"], "2020-01-02": ["1e30", "5"], "2020-02-01": ["5", "4e-10"], "2020-02-02": ["0.35"]}
    lines = line_table(spark, [order_line(order_sn=f"{day}{a}", ctime=f"{day} 10:00:00", actual_amount=a)
                               for day, found in amounts.items() for a in found])
    root = work_dir(spark, "amounts")
    O.sales_rollup(spark, parse_orders(lines).valid, root + "/daily", root + "/monthly")
    both = O.rollup_union(O.read_period_table(spark, root + "/daily", "day"), O.read_period_table(spark, root + "/monthly", "month"))
    assert {r.period: r.total_amount for r in both.collect()} == {
        "2020-01-01": 0.3, "2020-01-02": 1e30, "2020-02-01": pytest.approx(5.0000000004, abs=1e-14), "2020-02-02": 0.35,
        "2020-01": 1e30, "2020-02": pytest.approx(5.3500000004, abs=1e-14)}
