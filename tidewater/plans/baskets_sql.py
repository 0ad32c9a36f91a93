"""Reference SQL (DuckDB dialect) for goods bought together."""

from tidewater.plans.orders_sql import CURRENT_ORDERS

GOODS_BOUGHT_TOGETHER_SQL = f"""
WITH {CURRENT_ORDERS}, b AS (SELECT DISTINCT buy_tel, goods_id FROM current_orders WHERE buy_tel <> ''),
n AS (SELECT count(DISTINCT buy_tel) AS everyone FROM b),
g AS (SELECT goods_id, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.goods_id AS goods_a, y.goods_id AS goods_b, count(*) AS buyers
      FROM b x JOIN b y ON x.buy_tel = y.buy_tel AND x.goods_id < y.goods_id GROUP BY 1, 2)
SELECT goods_a, goods_b, p.buyers, CAST(p.buyers * everyone AS DOUBLE) / (ga.buyers * gb.buyers) AS lift
FROM p JOIN g ga ON ga.goods_id = goods_a JOIN g gb ON gb.goods_id = goods_b, n WHERE p.buyers * 200 >= everyone
"""
