"""Reference SQL (DuckDB dialect) for the text jobs."""

from __future__ import annotations

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                 ' ')) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_UNTRIMMED_SQL = """
WITH p AS (SELECT value, string_split(value, ' ') AS q FROM text_lines),
k AS (SELECT CASE WHEN value = '' THEN q
                  ELSE q[1:coalesce(list_max(list_transform(generate_series(1, len(q)),
                                        lambda i: CASE WHEN q[i] <> '' THEN i ELSE 0 END)), 0)]
             END AS words FROM p)
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM k) GROUP BY word
"""

APPROX_TOP_WORDS_SQL = r"""
SELECT word, count(*) AS est_count
FROM (SELECT unnest(string_split(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                 ' ')) AS word FROM text_lines)
GROUP BY word ORDER BY est_count DESC, word LIMIT 100
"""

RECORD_SCAN_SQL = """
WITH p AS (SELECT path, string_split(body, '@@') AS q FROM message_files),
k AS (SELECT path, CASE WHEN q[len(q)] = '' THEN q[1:len(q) - 1] ELSE q END AS r FROM p)
SELECT path, CAST(i - 1 AS BIGINT) AS record_no, r[i] AS record
FROM (SELECT path, r, unnest(generate_series(1, len(r))) AS i FROM k)
"""

# Compressed and re-encoded copies of the text lines read back as lines: a carriage return at the
# end of a value becomes part of the line end.
TEXT_ROUND_TRIP_SQL = r"SELECT regexp_replace(value, '\r$', '') AS value FROM text_lines"

TEXT_VALUES_SQL = "SELECT value FROM text_lines"

TEXT_SEARCH_INDEX_SQL = r"""
WITH w AS (SELECT file, unnest(string_split(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ')) AS word
           FROM text_lines),
c AS (SELECT word, file, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL)
SELECT word, file, count, count * ln((SELECT count(DISTINCT file) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM c
"""
