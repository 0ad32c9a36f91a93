"""Reference SQL (DuckDB dialect) for the order jobs, over the raw tables registered as views
under their names. Used by the tests to check each job against an independent formulation.

``VALID_ORDERS`` is a common table expression built from the order layout by one rule per field
type; every statement below starts from it.
"""

from __future__ import annotations

from tidewater.schemas import ORDER_FIELDS

_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
SHAPED_CTIME = r"regexp_full_match(ctime, '[0-9]{4}-[0-9]{2}-[0-9]{2}\s[0-9]{2}:[0-9]{2}:[0-9]{2}')"
MONEY = "DECIMAL(38,9)"


def _raw(i: int) -> str:
    return f"a[{i + 1}]" if i < len(ORDER_FIELDS) - 1 else "array_to_string(a[48:], '##')"


def _typed(i: int, kind: str) -> str:
    raw = _raw(i)
    if kind == "string":
        return raw
    if kind == "double":
        return (f"CASE WHEN regexp_full_match(trim({raw}), '{_DEC}') "
                f"AND isfinite(TRY_CAST(trim({raw}) AS DOUBLE)) "
                f"THEN TRY_CAST(trim({raw}) AS DOUBLE) END")
    sql_type = "BIGINT" if kind == "bigint" else "INTEGER"
    return (f"CASE WHEN regexp_full_match(trim({raw}), '{_INT}') "
            f"THEN TRY_CAST(trim({raw}) AS {sql_type}) END")


ORDER_COLUMN_LIST = ", ".join(name for name, _ in ORDER_FIELDS)

VALID_ORDERS = (
    "split_orders AS (SELECT file, line, value, string_split(value, '##') AS a FROM order_lines), "
    "typed_orders AS (SELECT file, line, value, len(a) >= 48 AS enough, "
    + ", ".join(f"{_typed(i, kind)} AS {name}" for i, (name, kind) in enumerate(ORDER_FIELDS))
    + " FROM split_orders), "
    "parsed_orders AS (SELECT *, enough AND "
    + " AND ".join(f"{name} IS NOT NULL" for name, kind in ORDER_FIELDS if kind != "string")
    + " AS ok FROM typed_orders), "
    "valid_orders AS (SELECT file, line, value, " + ORDER_COLUMN_LIST
    + " FROM parsed_orders WHERE ok)"
)

CURRENT_ORDERS = (
    VALID_ORDERS + ", current_orders AS (SELECT * FROM valid_orders "
    "QUALIFY row_number() OVER (PARTITION BY order_sn ORDER BY file DESC, line DESC) = 1)"
)

ORDERS_INGEST_SQL = f"WITH {VALID_ORDERS} SELECT file, line, {ORDER_COLUMN_LIST} FROM valid_orders"

ORDER_UPSERT_SQL = f"WITH {CURRENT_ORDERS} SELECT {ORDER_COLUMN_LIST} FROM current_orders"

ORDER_LINE_DEDUP_SQL = """
SELECT value, count(*) AS copies, arg_min(file, struct_pack(f := file, l := line)) AS first_file,
       arg_min(line, struct_pack(f := file, l := line)) AS first_line
FROM order_lines GROUP BY value
"""

ORDER_STATE_HISTORY_SQL = f"""
WITH {VALID_ORDERS},
firsts AS (SELECT * FROM valid_orders
           QUALIFY row_number() OVER (PARTITION BY value ORDER BY file, line) = 1),
numbered AS (SELECT order_sn, state, utime, file, line,
       row_number() OVER (PARTITION BY order_sn ORDER BY file, line) AS version,
       count(*) OVER (PARTITION BY order_sn) AS versions FROM firsts)
SELECT order_sn, CAST(version AS INTEGER) AS version, state, utime, file, line,
       version = versions AS is_current FROM numbered
"""

ORDERS_RANKED_BY_AMOUNT_SQL = f"""
WITH {VALID_ORDERS}
SELECT row_number() OVER (ORDER BY actual_amount DESC, id, file, line) AS position,
       file, line, id, order_sn, actual_amount FROM valid_orders
"""

DAILY_SALES_SQL = f"""
WITH {VALID_ORDERS}
SELECT substr(ctime, 1, 10) AS day,
       CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) AS total_amount
FROM valid_orders WHERE {SHAPED_CTIME} GROUP BY 1
"""

MONTHLY_SALES_SQL = f"""
WITH {VALID_ORDERS}
SELECT substr(ctime, 1, 7) AS month,
       CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) AS total_amount
FROM valid_orders WHERE {SHAPED_CTIME} GROUP BY 1
"""

SALES_ROLLUP_CHAIN_SQL = f"""
WITH {VALID_ORDERS}, shaped AS (SELECT * FROM valid_orders WHERE {SHAPED_CTIME})
SELECT 'day' AS grain, substr(ctime, 1, 10) AS period,
       CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) AS total_amount FROM shaped GROUP BY 2
UNION ALL
SELECT 'month', substr(ctime, 1, 7), CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE)
FROM shaped GROUP BY 2
"""

DAILY_ORDER_STATS_SQL = f"""
WITH {VALID_ORDERS}, d AS (
  SELECT substr(ctime, 1, 10) AS day, count(DISTINCT order_sn) AS orders, count(*) AS lines,
         CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) AS sum_amount,
         min(actual_amount) AS min_amount, max(actual_amount) AS max_amount
  FROM valid_orders WHERE {SHAPED_CTIME} GROUP BY 1)
SELECT *, sum_amount / lines AS avg_amount FROM d
"""

MONTHLY_SALES_BY_PROVINCE_SQL = f"""
WITH {CURRENT_ORDERS}
SELECT province, substr(ctime, 1, 7) AS month, count(*) AS orders,
       CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) AS total_amount
FROM current_orders WHERE {SHAPED_CTIME} GROUP BY 1, 2
"""

BUYER_ORDER_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS}
SELECT buy_tel, count(*) AS orders,
       CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) AS total_amount,
       min(CASE WHEN {SHAPED_CTIME} THEN substr(ctime, 1, 10) END) AS first_day,
       max(CASE WHEN {SHAPED_CTIME} THEN substr(ctime, 1, 10) END) AS last_day
FROM current_orders WHERE buy_tel <> '' GROUP BY 1
"""

BUYER_RETENTION_COHORTS_SQL = f"""
WITH {CURRENT_ORDERS}, o AS (
  SELECT buy_tel, actual_amount, CAST(substr(ctime, 1, 7) || '-01' AS DATE) AS month
  FROM current_orders
  WHERE buy_tel <> '' AND {SHAPED_CTIME} AND substr(ctime, 6, 2) BETWEEN '01' AND '12'),
firsts AS (SELECT buy_tel, min(month) AS cohort FROM o GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_buyers FROM firsts GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(DISTINCT buy_tel) AS buyers, any_value(cohort_buyers) AS cohort_buyers,
       count(DISTINCT buy_tel) / any_value(cohort_buyers) AS retention,
       CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) AS total_amount
FROM o JOIN firsts USING (buy_tel) JOIN sizes USING (cohort) GROUP BY cohort, month
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH {VALID_ORDERS}, d AS (
  SELECT order_sn, try_strptime(substr(ctime, 1, 10), '%Y-%m-%d') AS created,
         try_strptime(nullif(regexp_extract(file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), ''),
                      '%Y-%m-%d') AS arrived
  FROM valid_orders WHERE {SHAPED_CTIME})
SELECT CAST(date_diff('day', created, arrived) AS INTEGER) AS lag_days, count(*) AS lines,
       count(DISTINCT order_sn) AS orders
FROM d WHERE created IS NOT NULL AND arrived IS NOT NULL GROUP BY 1
"""

DELIVERY_DELAY_BY_COURIER_SQL = f"""
WITH {CURRENT_ORDERS}, t AS (
  SELECT express_name,
    CASE WHEN regexp_full_match(order_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(order_time, '%Y-%m-%d %H:%M:%S') END AS o,
    CASE WHEN regexp_full_match(actual_delivery_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(actual_delivery_time, '%Y-%m-%d %H:%M:%S') END AS d
  FROM current_orders),
h AS (SELECT express_name, (epoch(d) - epoch(o)) / 3600.0 AS delay FROM t
      WHERE o IS NOT NULL AND d IS NOT NULL)
SELECT express_name, count(*) AS orders, avg(delay) AS avg_delay_hours,
       max(delay) AS max_delay_hours FROM h GROUP BY 1
"""

ORDER_AMOUNT_STATS_SQL = f"""
WITH {VALID_ORDERS}, s AS (
  SELECT max(actual_amount) AS max_amount, min(actual_amount) AS min_amount,
         CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) AS sum_amount, count(*) AS count
  FROM valid_orders)
SELECT max_amount, min_amount, sum_amount / nullif(count, 0) AS avg_amount, sum_amount, count
FROM s
"""

ORDER_AMOUNT_AVG_SQL = f"""
WITH {VALID_ORDERS}
SELECT CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) / count(*) AS avg_amount
FROM valid_orders
"""

TOP_ORDER_AMOUNTS_SQL = f"""
WITH {VALID_ORDERS}
SELECT arg_max(order_sn, struct_pack(i := id, s := order_sn)) AS order_sn, actual_amount
FROM valid_orders GROUP BY actual_amount ORDER BY actual_amount DESC LIMIT 5
"""

GOODS_SALES_TOP10_SQL = f"""
WITH {VALID_ORDERS}, g AS (
  SELECT goods_id, count(*) AS lines,
         CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) AS total_amount
  FROM valid_orders GROUP BY 1 ORDER BY total_amount DESC, goods_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, goods_id) AS INTEGER) AS rank,
       g.goods_id, p.name AS goods_name, lines, total_amount
FROM g LEFT JOIN products p ON p.id = g.goods_id
"""

ORDER_FILE_QUALITY_REPORT_SQL = f"""
WITH {VALID_ORDERS},
flags AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY file, line) > 1 AS repeated
          FROM parsed_orders)
SELECT file, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE NOT ok) AS invalid,
       count(*) FILTER (WHERE trim(value) = '') AS blank,
       count(*) FILTER (WHERE repeated) AS repeated,
       count(*) FILTER (WHERE ok AND NOT coalesce({SHAPED_CTIME}, false)) AS bad_ctime
FROM flags GROUP BY file
"""

ORDERS_PARTITIONED_BY_DAY_SQL = f"""
WITH {CURRENT_ORDERS}
SELECT CASE WHEN {SHAPED_CTIME} THEN substr(ctime, 1, 10) ELSE 'invalid' END AS day,
       {ORDER_COLUMN_LIST}
FROM current_orders
"""

ORDERS_TO_PARQUET_SQL = """
WITH s AS (SELECT value, string_split(value, '##') AS p FROM order_lines),
f AS (SELECT value, CASE WHEN len(p) > 48 THEN list_concat(p[1:47], [array_to_string(p[48:], '##')])
                         ELSE p END AS q FROM s),
k AS (SELECT CASE WHEN value = '' THEN q
                  ELSE q[1:coalesce(list_max(list_transform(generate_series(1, len(q)),
                                        lambda i: CASE WHEN q[i] <> '' THEN i ELSE 0 END)), 0)] END AS r
      FROM f)
SELECT """ + ", ".join(f"r[{i + 1}] AS {name}" for i, (name, _) in enumerate(ORDER_FIELDS)) + """
FROM k
"""

DAILY_SALES_BY_STATE_SQL = f"""
WITH {VALID_ORDERS}
SELECT substr(ctime, 1, 10) AS day, state, count(*) AS lines,
       CAST(sum(CAST(actual_amount AS {MONEY})) AS DOUBLE) AS total_amount
FROM valid_orders WHERE {SHAPED_CTIME} GROUP BY 1, 2
"""

REFUND_SHARE_BY_GOODS_SQL = f"""
WITH {CURRENT_ORDERS}, r AS (
  SELECT goods_id, actual_amount,
         (state = 'REFUNDING' OR coalesce(after_sales_state, 0) <> 0) AS refunded
  FROM current_orders
)
SELECT goods_id, count(*) AS orders, count(*) FILTER (WHERE refunded) AS refund_orders,
       (count(*) FILTER (WHERE refunded)) / count(*) AS refund_share,
       CAST(sum(CASE WHEN refunded THEN CAST(actual_amount AS {MONEY}) END) AS DOUBLE)
         AS refund_amount
FROM r GROUP BY 1
"""

ORDER_FIELD_PROFILE_SQL = f"""
WITH split_lines AS (SELECT string_split(value, '##') AS a FROM order_lines),
fields AS (SELECT unnest(range(48)) AS position, unnest(list_concat(a[1:47], [{_raw(47)}])) AS v
           FROM split_lines WHERE len(a) >= 48),
filled AS (SELECT *, regexp_full_match(trim(v), '{_DEC}') AND isfinite(TRY_CAST(trim(v) AS DOUBLE)) AS is_number
           FROM fields WHERE trim(v) <> ''),
ranked AS (SELECT position, v, count(*) AS n FROM filled GROUP BY position, v
           QUALIFY row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, v) = 1),
profile AS (SELECT position, count(*) AS filled, count(*) FILTER (WHERE is_number) AS numeric_values,
                   count(DISTINCT v) AS distinct_values, max(length(v)) AS longest, min(v) AS least_value,
                   max(v) AS greatest_value FROM filled GROUP BY position),
names AS (SELECT unnest(range(48)) AS position, unnest(string_split('{ORDER_COLUMN_LIST}', ', ')) AS field)
SELECT CAST(position AS INTEGER) AS position, field, coalesce(filled, 0) AS filled,
       coalesce(numeric_values, 0) AS "numeric", coalesce(distinct_values, 0) AS distinct_values,
       CAST(coalesce(longest, 0) AS INTEGER) AS longest, least_value, greatest_value, v AS top_value,
       coalesce(n, 0) AS top_count
FROM names LEFT JOIN profile USING (position) LEFT JOIN ranked USING (position)
"""
