"""Reference SQL (DuckDB dialect) for the product jobs and the database transfers."""

from __future__ import annotations

_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

VALID_FEED = (
    "split_feed AS (SELECT file, line, value, string_split(value, chr(9)) AS q "
    "FROM product_feed_lines), "
    "kept_feed AS (SELECT file, line, value, CASE WHEN value = '' THEN q ELSE "
    "q[1:coalesce(list_max(list_transform(generate_series(1, len(q)), "
    "lambda i: CASE WHEN q[i] <> '' THEN i ELSE 0 END)), 0)] END AS f FROM split_feed), "
    "valid_feed AS (SELECT file, line, CAST(trim(f[2]) AS BIGINT) AS id, f[3] AS name, "
    "f[4] AS model, f[5] AS color, CAST(trim(f[6]) AS DOUBLE) AS price, "
    "CAST(trim(f[6]) AS DECIMAL(12,2)) AS price_2 FROM kept_feed "
    f"WHERE len(f) >= 6 AND regexp_full_match(trim(f[2]), '{_INT}') "
    "AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL "
    f"AND regexp_full_match(trim(f[6]), '{_DEC}') AND isfinite(TRY_CAST(trim(f[6]) AS DOUBLE)))"
)

PRODUCT_FEED_INGEST_SQL = f"""
WITH {VALID_FEED} SELECT file, line, id, name, model, color, price FROM valid_feed
"""

PRODUCT_DUMP_LOAD_SQL = f"""
WITH {VALID_FEED}
SELECT id, name, model, color, price FROM products
UNION ALL
SELECT id, name, model, color, price_2 FROM valid_feed
"""

PRODUCT_FEED_MERGE_SQL = f"""
WITH {VALID_FEED},
latest AS (SELECT * FROM valid_feed
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, line DESC) = 1)
SELECT id, name, model, color, price FROM products WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, name, model, color, price_2 FROM latest
"""

PARQUET_TO_TEXT_SQL = r"""
SELECT concat_ws('', 'id: ' || id || chr(10), 'name: ' || name || chr(10),
                 'model: ' || model || chr(10), 'color: ' || color || chr(10),
                 'price: ' || CAST(price AS VARCHAR) || chr(10)) AS text
FROM products
"""

PRODUCT_QUERY_DUMP_SQL = """
SELECT row_number() OVER (ORDER BY id) - 1 AS row_no,
       concat_ws(chr(9), CAST(row_number() OVER (ORDER BY id) - 1 AS VARCHAR),
                 coalesce(CAST(id AS VARCHAR), 'null'), coalesce(name, 'null'),
                 coalesce(model, 'null'), coalesce(color, 'null'),
                 coalesce(CAST(price AS VARCHAR), 'null')) AS line
FROM products
"""

TABLE_IMPORT_TEXT_SQL = """
SELECT concat_ws(',', coalesce(CAST(id AS VARCHAR), 'null'), coalesce(name, 'null'),
                 coalesce(model, 'null'), coalesce(color, 'null'),
                 coalesce(CAST(price AS VARCHAR), 'null')) AS value
FROM products
"""

TABLE_EXPORT_TEXT_SQL = "SELECT id, name, model, color, price FROM products"
