"""Reference SQL (DuckDB dialect) for the order mart, its audit and the catalogue comparison."""

from tidewater.plans.orders_sql import CURRENT_ORDERS
from tidewater.plans.payments_sql import CURRENT_PAYMENTS

ORDER_MART_SQL = f"""
WITH {CURRENT_ORDERS}, {CURRENT_PAYMENTS}
SELECT order_sn, state, goods_id, g.name AS product_name, g.price AS list_price, actual_amount, o.ctime,
       (SELECT count(*) FROM current_payments c WHERE c.order_id = o.order_sn) AS payments, p.type AS payment_type
FROM current_orders o LEFT JOIN products g ON g.id = goods_id
LEFT JOIN current_payments p ON p.id = o.pay_id AND o.pay_id <> ''
"""

ORDER_REFERENCE_AUDIT_SQL = f"""
WITH {CURRENT_ORDERS}, {CURRENT_PAYMENTS}
SELECT order_sn, 'unknown_product' AS problem, CAST(goods_id AS VARCHAR) AS reference, NULL AS payment_order_id
FROM current_orders WHERE goods_id NOT IN (SELECT id FROM products)
UNION ALL SELECT order_sn, 'unknown_payment', pay_id, NULL FROM current_orders
WHERE pay_id <> '' AND pay_id NOT IN (SELECT id FROM current_payments)
UNION ALL SELECT order_sn, 'other_payment', pay_id, order_id FROM current_orders o JOIN current_payments p ON p.id = pay_id
WHERE pay_id <> '' AND order_id <> order_sn
"""

# The catalogue is the product dump without its row numbers, in the layout of a supplier.
PRODUCT_CATALOG_COMPARE_SQL = r"""
WITH c AS (SELECT file, line, string_split(rtrim(replace(substr(value, instr(value, chr(9)) + 1), chr(9), '##'), '#'), '##') AS f
           FROM product_feed_lines WHERE contains(value, chr(9))),
t AS (SELECT file, line, CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS id,
             f[2] AS name, f[3] AS model, f[4] AS color,
             CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN trim(f[5]) END AS price FROM c WHERE len(f) >= 5),
n AS (SELECT * FROM t WHERE id IS NOT NULL AND price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, line DESC) = 1),
j AS (SELECT coalesce(n.id, p.id) AS id, n.id IS NULL AS gone, p.id IS NULL AS fresh, p.price AS old_price,
             CAST(n.price AS DOUBLE) AS new_price,
             concat_ws(',', CASE WHEN coalesce(n.name, '') <> coalesce(p.name, '') THEN 'name' END,
                       CASE WHEN coalesce(n.model, '') <> coalesce(p.model, '') THEN 'model' END,
                       CASE WHEN coalesce(n.color, '') <> coalesce(p.color, '') THEN 'color' END,
                       CASE WHEN CAST(n.price AS DECIMAL(12,2)) IS DISTINCT FROM p.price THEN 'price' END) AS changed
      FROM n FULL JOIN products p ON p.id = n.id)
SELECT id, CASE WHEN fresh THEN 'new' WHEN gone THEN 'missing' WHEN changed <> '' THEN 'changed' ELSE 'same' END AS status,
       CASE WHEN NOT fresh AND NOT gone AND changed <> '' THEN changed END AS changed_fields, old_price, new_price FROM j
"""
