"""Expected-result SQL (DuckDB dialect) stating what the count-record reports return.

Each constant is a complete query over a view named ``kv_records``; the tests
compare them with the Spark reports.
"""

SUM_BY_KEY_SQL = """
SELECT key, CAST(sum(value) AS BIGINT) AS total, count(*) AS n FROM kv_records GROUP BY key
"""

CLEAN_RECORDS_SQL = """
WITH clean AS (
  SELECT DISTINCT ON (source_path, record_no) source_path, record_no, key, value
  FROM kv_records WHERE NOT regexp_matches(source_path, '/_')
)
"""

TOP_KEYS_SQL = CLEAN_RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, encode(key)) AS INTEGER) AS rank, key, total
FROM (SELECT key, CAST(sum(value) AS BIGINT) AS total FROM clean GROUP BY key)
ORDER BY total DESC, encode(key) LIMIT 100
"""

COUNT_RUN_AUDIT_SQL = """
WITH r AS (
  SELECT regexp_replace(regexp_replace(source_path, '/part-r-[^/]*$', ''), '/_temporary(/.*)?$', '') AS run,
         regexp_matches(source_path, '/_') AS hidden, source_path, record_no, value
  FROM kv_records
), d AS (SELECT DISTINCT ON (source_path, record_no) * FROM r)
SELECT run,
       (SELECT count(DISTINCT source_path) FROM d d2 WHERE d2.run = a.run AND NOT d2.hidden) AS shards,
       (SELECT count(*) FROM d d2 WHERE d2.run = a.run AND NOT d2.hidden) AS records,
       count(*) - (SELECT count(*) FROM d d2 WHERE d2.run = a.run) AS duplicate_rows,
       count(*) FILTER (WHERE hidden) AS leftover_rows,
       CAST(coalesce((SELECT sum(value) FROM d d2 WHERE d2.run = a.run AND NOT d2.hidden), 0) AS BIGINT) AS total
FROM r a GROUP BY run
"""

JAVA_HASH_SQL = """
WITH k AS (SELECT DISTINCT key FROM kv_records),
units AS (
  SELECT key, flatten(list_transform(string_split(key, ''), lambda ch:
           CASE WHEN unicode(ch) > 65535
                THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
                ELSE [unicode(ch)] END)) AS u
  FROM k
), unsigned AS (
  SELECT key, CASE WHEN length(key) = 0 THEN 0
                   ELSE list_reduce(list_prepend(CAST(0 AS BIGINT), list_transform(u, lambda x: CAST(x AS BIGINT))),
                                    lambda h, x: (h * 31 + x) % 4294967296) END AS h
  FROM units
), hashed AS (
  SELECT key, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS java_hash FROM unsigned
)
"""

JAVA_HASH_SHARD_SQL = JAVA_HASH_SQL + """
SELECT key, java_hash, CAST(((java_hash % 7) + 7) % 7 AS INTEGER) AS shard FROM hashed
"""

SORT_WITHIN_SHARDS_SQL = JAVA_HASH_SQL + """
SELECT key, shard, row_number() OVER (PARTITION BY shard ORDER BY encode(key)) - 1 AS pos
FROM (SELECT key, CAST(((java_hash % 7) + 7) % 7 AS INTEGER) AS shard FROM hashed)
"""

NORMALIZED_KEY_TOTALS_SQL = CLEAN_RECORDS_SQL + """
SELECT norm AS key, CAST(sum(value) AS BIGINT) AS total, count(DISTINCT key) AS variants
FROM (SELECT lower(regexp_replace(key, '^\\s+|\\s+$', '', 'g')) AS norm, key, value FROM clean)
WHERE norm <> ''
GROUP BY norm
"""

RECORDS_AS_READ_SQL = """
SELECT DISTINCT source_path, record_no, key, value FROM kv_records
"""

SHARD_MERGE_SQL = """
SELECT key, CAST(sum(value) AS BIGINT) AS total, count(*) AS n_records
FROM (SELECT DISTINCT ON (source_path, record_no) source_path, record_no, key, value FROM kv_records
      WHERE NOT regexp_matches(substr(source_path, length('/data/counts/') + 1), '(^|/)[_.]'))
GROUP BY key
"""

KEY_TOTAL_LINES_SQL = """
SELECT key || chr(9) || CAST(CAST(sum(value) AS BIGINT) AS VARCHAR) AS line FROM kv_records GROUP BY key
"""

USER_REDUCE_GROUPS_SQL = """
SELECT key, CAST(sum(value) AS BIGINT) AS total FROM kv_records GROUP BY key
"""

SHARDED_WORD_COUNT_SQL = """
WITH k AS (
  SELECT word AS key, count(*) AS cnt
  FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word FROM text_lines) GROUP BY word
), units AS (
  SELECT key, cnt, flatten(list_transform(string_split(key, ''), lambda ch:
           CASE WHEN unicode(ch) > 65535
                THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
                ELSE [unicode(ch)] END)) AS u
  FROM k
), hashed AS (
  SELECT key, cnt, list_reduce(list_prepend(CAST(0 AS BIGINT), list_transform(u, lambda x: CAST(x AS BIGINT))),
                               lambda h, x: (h * 31 + x) % 4294967296) AS h
  FROM units
), sharded AS (
  SELECT key, cnt, CAST((((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 7) + 7) % 7 AS INTEGER) AS shard
  FROM hashed
)
SELECT key AS word, cnt, shard, row_number() OVER (PARTITION BY shard ORDER BY encode(key)) - 1 AS pos FROM sharded
"""

SHARD_PLACEMENT_CHECK_SQL = JAVA_HASH_SQL + """
, r AS (
  SELECT regexp_replace(source_path, '/part-r-[^/]*$', '') AS run, source_path, key,
         CAST(regexp_extract(source_path, 'part-r-0*([0-9]+)$', 1) AS INTEGER) AS shard
  FROM kv_records WHERE NOT regexp_matches(source_path, '/_')
), n AS (SELECT run, count(DISTINCT source_path) AS n FROM r GROUP BY run),
placed AS (
  SELECT DISTINCT r.run, r.key, r.shard, CAST(((h.java_hash % n.n) + n.n) % n.n AS INTEGER) AS expected
  FROM r JOIN n USING (run) JOIN hashed h USING (key)
), spread AS (SELECT run, key, count(*) AS k FROM placed GROUP BY run, key)
SELECT p.run, p.key, p.shard, p.expected FROM placed p JOIN spread s USING (run, key)
WHERE p.shard <> p.expected OR s.k > 1
"""

COUNT_RUN_CHANGES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (source_path, record_no) regexp_replace(source_path, '/part-r-.*$', '') AS run, key, value, written_at
  FROM kv_records WHERE NOT regexp_matches(source_path, '/[_.]')
), runs AS (
  SELECT run, lag(run) OVER w AS previous_run FROM (SELECT run, max(written_at) AS written FROM r GROUP BY run)
  WINDOW w AS (ORDER BY written, run)
), c AS (
  SELECT run, key, sum(value) AS cnt FROM r GROUP BY ALL
), pairs AS (
  SELECT runs.run, c.key AS now, c.cnt AS cnt, NULL AS before, NULL AS cnt_before FROM runs JOIN c ON c.run = runs.run
  UNION ALL
  SELECT runs.run, NULL, NULL, c.key, c.cnt FROM runs JOIN c ON c.run = runs.previous_run
), keys AS (
  SELECT run, coalesce(now, before) AS key, max(cnt) AS cnt, max(cnt_before) AS cnt_before FROM pairs GROUP BY ALL
)
SELECT run, previous_run, count(*) FILTER (WHERE cnt_before IS NULL) AS added, count(*) FILTER (WHERE cnt IS NULL) AS removed,
       count(*) FILTER (WHERE cnt <> cnt_before) AS changed, count(*) FILTER (WHERE cnt = cnt_before) AS unchanged
FROM keys JOIN runs USING (run) GROUP BY ALL
"""

CLEAN_RUNS_SQL = JAVA_HASH_SQL + """
, records AS (
  SELECT DISTINCT source_path, record_no, key, value, string_split(source_path, '/part-r-')[1] AS run
  FROM kv_records WHERE NOT regexp_matches(source_path, '/[_.]') AND contains(source_path, '/part-r-')
), runs AS (SELECT run, count(DISTINCT source_path) AS n FROM records GROUP BY run),
totals AS (SELECT run, key, sum(value) AS total FROM records GROUP BY run, key),
placed AS (SELECT run, key, total, ((java_hash % n) + n) % n AS shard FROM totals JOIN runs USING (run) JOIN hashed USING (key))
SELECT run, key, CAST(shard AS INTEGER) AS shard, row_number() OVER (PARTITION BY run, shard ORDER BY encode(key)) - 1 AS pos, CAST(total AS BIGINT) AS total
FROM placed
"""
