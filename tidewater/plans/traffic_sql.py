"""Reference SQL (DuckDB dialect) for the traffic-log jobs."""

from __future__ import annotations

_INT = r"[+-]?[0-9]+"


def _int(expr: str, sql_type: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '{_INT}') "
            f"THEN TRY_CAST(trim({expr}) AS {sql_type}) END")


VALID_TRAFFIC = (
    "split_traffic AS (SELECT file, line, value, string_split(CASE WHEN starts_with(value, chr(65279)) "
    "THEN value[2:] ELSE value END, chr(9)) AS c FROM traffic_lines), "
    "typed_traffic AS (SELECT file, line, value, len(c) >= 10 AS enough, "
    f"{_int('c[1]', 'BIGINT')} AS ts_millis, c[2] AS phone, c[5] AS host, c[6] AS category, "
    f"{_int('c[7]', 'INTEGER')} AS up_packets, {_int('c[8]', 'INTEGER')} AS down_packets, "
    f"{_int('c[9]', 'INTEGER')} AS up_bytes, {_int('c[10]', 'INTEGER')} AS down_bytes, "
    "c[11] AS status FROM split_traffic), "
    "parsed_traffic AS (SELECT *, enough AND up_packets IS NOT NULL AND down_packets IS NOT NULL "
    "AND up_bytes IS NOT NULL AND down_bytes IS NOT NULL AS ok FROM typed_traffic), "
    "valid_traffic AS (SELECT * FROM parsed_traffic WHERE ok)"
)

TRAFFIC_INGEST_SQL = f"""
WITH {VALID_TRAFFIC}
SELECT file, line, ts_millis, phone, host, category, up_packets, down_packets, up_bytes,
       down_bytes, status FROM valid_traffic
"""

TRAFFIC_TOTALS_SQL = f"""
WITH {VALID_TRAFFIC}
SELECT phone, CAST(sum(up_packets) AS BIGINT) AS up_packets,
       CAST(sum(down_packets) AS BIGINT) AS down_packets,
       CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes
FROM valid_traffic GROUP BY phone
"""

TRAFFIC_TOP_PHONES_SQL = f"""
WITH {VALID_TRAFFIC},
t AS (SELECT phone, CAST(sum(up_bytes) + sum(down_bytes) AS BIGINT) AS total_bytes
      FROM valid_traffic GROUP BY phone ORDER BY total_bytes DESC, phone LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, phone) AS INTEGER) AS rank, phone,
       total_bytes FROM t
"""

TRAFFIC_BY_HOST_SQL = f"""
WITH {VALID_TRAFFIC}
SELECT host, category, count(*) AS lines, count(DISTINCT phone) AS phones,
       CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes
FROM valid_traffic GROUP BY 1, 2
"""

TRAFFIC_DAILY_USAGE_SQL = f"""
WITH {VALID_TRAFFIC}
SELECT phone, strftime(epoch_ms(ts_millis), '%Y-%m-%d') AS day, count(*) AS lines,
       CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes
FROM valid_traffic WHERE ts_millis IS NOT NULL GROUP BY 1, 2
"""

TRAFFIC_FILE_QUALITY_REPORT_SQL = f"""
WITH {VALID_TRAFFIC}
SELECT file, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE NOT ok) AS invalid,
       count(*) FILTER (WHERE starts_with(value, chr(65279))) AS bom,
       count(*) FILTER (WHERE ok AND ts_millis IS NULL) AS bad_ts
FROM parsed_traffic GROUP BY file
"""
