"""Reference SQL (DuckDB dialect) for the payment jobs and the order-payment joins."""

from __future__ import annotations

from tidewater.plans.orders_sql import (
    CURRENT_ORDERS,
    MONEY,
    SHAPED_CTIME,
    VALID_ORDERS,
)
from tidewater.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS

PAYMENT_COLUMN_LIST = ", ".join(PAYMENT_COLUMNS)

VALID_PAYMENTS = (
    "split_payments AS (SELECT file, line, value, string_split(value, ',') AS b "
    "FROM payment_lines), "
    "valid_payments AS (SELECT file, line, value, "
    + ", ".join(f"b[{i + 1}] AS {c}" for i, c in enumerate(PAYMENT_COLUMNS[:-1]))
    + ", array_to_string(b[8:], ',') AS remark FROM split_payments WHERE len(b) >= 8)"
)

CURRENT_PAYMENTS = (
    VALID_PAYMENTS + ", current_payments AS (SELECT * FROM valid_payments "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, line DESC) = 1)"
)

_ORDER_SIDE = ", ".join(f"o.{c}" for c in ORDER_COLUMNS)
_PAYMENT_SIDE = ", ".join(f"p.{c} AS payment_{c}" for c in PAYMENT_COLUMNS[1:])

PAYMENTS_INGEST_SQL = f"WITH {VALID_PAYMENTS} SELECT file, line, {PAYMENT_COLUMN_LIST} " \
                      "FROM valid_payments"

PAYMENTS_TO_ORC_SQL = f"WITH {VALID_PAYMENTS} SELECT {PAYMENT_COLUMN_LIST} FROM valid_payments"

ORC_TO_TEXT_SQL = (f"WITH {VALID_PAYMENTS} SELECT concat_ws(',', {PAYMENT_COLUMN_LIST}) AS value "
                   "FROM valid_payments")

PAYMENT_UPSERT_SQL = f"WITH {CURRENT_PAYMENTS} SELECT {PAYMENT_COLUMN_LIST} FROM current_payments"

PAYMENT_LOOKUP_JOIN_SQL = f"""
WITH {VALID_ORDERS}, {CURRENT_PAYMENTS}
SELECT DISTINCT {_ORDER_SIDE}, {_PAYMENT_SIDE}
FROM valid_orders o JOIN current_payments p ON o.pay_id = p.id
WHERE o.pay_id <> ''
"""

_PAYMENT_ORDER_JOIN_BODY = f"""
one_order AS (SELECT * FROM valid_orders
  QUALIFY row_number() OVER (PARTITION BY order_sn ORDER BY id DESC, file DESC, line DESC) = 1),
one_payment AS (SELECT * FROM valid_payments
  WHERE starts_with(type, 'WEIXIN') OR starts_with(type, 'ALIPAY')
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY id DESC, file DESC, line DESC) = 1),
joined AS (SELECT {_ORDER_SIDE}, {_PAYMENT_SIDE}
  FROM one_order o JOIN one_payment p ON o.order_sn = p.order_id)
"""

PAYMENT_ORDER_JOIN_SQL = f"WITH {VALID_ORDERS}, {VALID_PAYMENTS}, {_PAYMENT_ORDER_JOIN_BODY} " \
                         "SELECT * FROM joined"

PAYMENT_TYPE_DAILY_SALES_SQL = f"""
WITH {VALID_ORDERS}, {VALID_PAYMENTS}, {_PAYMENT_ORDER_JOIN_BODY}
SELECT substr(ctime, 1, 10) AS day, payment_type, count(*) AS orders,
       CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) AS total_amount
FROM joined WHERE {SHAPED_CTIME} GROUP BY 1, 2
"""

ORDER_PAYMENT_UNION_SQL = f"""
WITH {VALID_ORDERS}, {VALID_PAYMENTS}
SELECT 'order' AS source, order_sn AS key, value AS record FROM valid_orders
UNION ALL
SELECT 'payment', order_id, value FROM valid_payments
"""

ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH {VALID_ORDERS}, {VALID_PAYMENTS},
o AS (SELECT order_sn, count(*) AS n FROM valid_orders GROUP BY 1),
p AS (SELECT order_id, count(DISTINCT id) AS n FROM valid_payments GROUP BY 1)
SELECT coalesce(o.order_sn, p.order_id) AS order_sn, coalesce(o.n, 0) AS order_lines,
       coalesce(p.n, 0) AS payment_ids,
       CASE WHEN o.n > 0 AND p.n > 0 THEN 'matched' WHEN o.n > 0 THEN 'order_only'
            ELSE 'payment_only' END AS status
FROM o FULL JOIN p ON o.order_sn = p.order_id
"""

CARD_SHARING_BUYERS_SQL = f"""
WITH {CURRENT_ORDERS}, {CURRENT_PAYMENTS}
SELECT p.bank_card, count(DISTINCT o.buy_tel) AS buyers, count(DISTINCT o.order_sn) AS orders
FROM current_orders o JOIN current_payments p ON p.order_id = o.order_sn
WHERE p.bank_card <> '' AND o.buy_tel <> ''
GROUP BY 1 HAVING count(DISTINCT o.buy_tel) >= 2
"""


_TIME = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

PAYMENT_DELAY_BY_TYPE_SQL = f"""
WITH {VALID_ORDERS}, {VALID_PAYMENTS}, {_PAYMENT_ORDER_JOIN_BODY},
t AS (SELECT payment_type,
        CASE WHEN regexp_full_match(ctime, {_TIME})
             THEN try_strptime(ctime, '%Y-%m-%d %H:%M:%S') END AS o,
        CASE WHEN regexp_full_match(payment_ctime, {_TIME})
             THEN try_strptime(payment_ctime, '%Y-%m-%d %H:%M:%S') END AS p
      FROM joined),
d AS (SELECT payment_type, (epoch(p) - epoch(o)) / 3600.0 AS delay FROM t
      WHERE o IS NOT NULL AND p IS NOT NULL)
SELECT payment_type, count(*) AS pairs, avg(delay) AS avg_delay_hours,
       max(delay) AS max_delay_hours FROM d GROUP BY 1
"""
