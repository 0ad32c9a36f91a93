"""Reference SQL (DuckDB dialect) for sessions and last visits."""

from tidewater.plans.orders_sql import CURRENT_ORDERS
from tidewater.plans.traffic_sql import VALID_TRAFFIC

TRAFFIC_SESSIONS_SQL = f"""
WITH {VALID_TRAFFIC}, marked AS (
  SELECT *, coalesce(ts_millis - lag(ts_millis) OVER w > 1800000, true) AS opens
  FROM valid_traffic WHERE ts_millis IS NOT NULL WINDOW w AS (PARTITION BY phone ORDER BY ts_millis, file, line)),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY phone ORDER BY ts_millis, file, line
                                                      ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT phone, min(ts_millis) AS start_millis, max(ts_millis) AS end_millis, count(*) AS lines,
       count(DISTINCT host) AS hosts, CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes
FROM numbered GROUP BY phone, session
"""

ORDER_LAST_VISIT_SQL = f"""
WITH {CURRENT_ORDERS}, {VALID_TRAFFIC}, timed AS (
  SELECT order_sn, buy_tel, epoch_ms(try_strptime(order_time, '%Y-%m-%d %H:%M:%S')) AS moment FROM current_orders
  WHERE regexp_full_match(order_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
SELECT order_sn, host, category, ts_millis AS visit_millis
FROM (SELECT * FROM timed WHERE moment IS NOT NULL) o
LEFT JOIN valid_traffic v ON v.phone = buy_tel AND buy_tel <> '' AND v.ts_millis <= moment
QUALIFY row_number() OVER (PARTITION BY order_sn ORDER BY ts_millis DESC NULLS LAST, v.file DESC, v.line DESC) = 1
"""
