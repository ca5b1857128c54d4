"""Expected-result SQL (DuckDB dialect) for the stream-table jobs.

Each constant is a complete query over views named ``tweet_lines`` and
``side_words``; the tests compare them with the Spark jobs.
"""

from .tweet_reports_sql import DISTINCT_TWEETS_SQL

_BLANK = "'^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}\\x{001C}-\\x{001F}]*$'"

LINE_KINDS_SQL = """
WITH kinds AS (
  SELECT line_id, file_path, value,
    CASE WHEN json_valid(value) THEN
      CASE WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
                AND json_type(value, '$.user') = 'OBJECT' AND json_type(value, '$.user.id') IN ('BIGINT', 'UBIGINT')
           THEN 'tweet'
           WHEN json_type(value) = 'OBJECT' AND json_type(value, '$.delete') = 'OBJECT'
                AND json_type(value, '$.delete.status') = 'OBJECT' AND json_exists(value, '$.delete.status.id')
           THEN 'delete'
           WHEN json_type(value) = 'OBJECT' AND json_exists(value, '$.limit') THEN 'limit'
           ELSE 'other_json' END
    WHEN regexp_matches(value, """ + _BLANK + """) THEN 'blank'
    ELSE 'malformed' END AS kind
  FROM tweet_lines
)
"""

CLASSIFY_LINES_SQL = LINE_KINDS_SQL + """
SELECT line_id, kind,
       CASE WHEN kind = 'tweet' THEN CAST(json_extract_string(value, '$.id') AS BIGINT)
            WHEN kind = 'delete' THEN TRY_CAST(json_extract_string(value, '$.delete.status.id') AS BIGINT) END AS tweet_id
FROM kinds
"""

LINE_KINDS_PER_FILE_SQL = LINE_KINDS_SQL + """
SELECT file_path, kind, count(*) AS n_lines, CAST(sum(octet_length(encode(value))) AS BIGINT) AS n_bytes
FROM kinds GROUP BY file_path, kind
"""

QUARANTINE_BAD_LINES_SQL = LINE_KINDS_SQL + """
SELECT line_id, file_path,
       CASE kind WHEN 'other_json' THEN 'unexpected_shape' ELSE kind END AS reason, value
FROM kinds WHERE kind IN ('blank', 'malformed', 'other_json')
"""

QUARANTINE_GOOD_LINES_SQL = LINE_KINDS_SQL + """
SELECT line_id, file_path, value
FROM kinds WHERE kind NOT IN ('blank', 'malformed', 'other_json')
"""

DEDUPE_TWEETS_SQL = DISTINCT_TWEETS_SQL + """
SELECT t.tweet_id, t.user_id, t.created_at, t.text, json_extract_string(t.j, '$.lang') AS lang, t.line_id, c.copies
FROM tweets t JOIN (SELECT tweet_id, count(*) AS copies FROM ranked GROUP BY tweet_id) c ON c.tweet_id = t.tweet_id
"""

APPLY_DELETE_NOTICES_SQL = DISTINCT_TWEETS_SQL + """
SELECT tweet_id, user_id, created_at FROM tweets
WHERE tweet_id NOT IN (
  SELECT TRY_CAST(json_extract_string(value, '$.delete.status.id') AS BIGINT) FROM tweet_lines
  WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                      AND json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT') END, false))
"""

BLOCKED_TAG_FILTER_SQL = DISTINCT_TWEETS_SQL + """
, blocked AS (
  SELECT DISTINCT lower(regexp_replace(trim(word), '^#', '')) AS tag FROM side_words WHERE list_name = 'blocked_tags'
)
SELECT tweet_id, user_id FROM tweets t
WHERE NOT EXISTS (SELECT 1 FROM (SELECT unnest(t.hashtags) AS tag) h JOIN blocked b ON b.tag = h.tag)
"""

BLOCKED_TAG_DROPS_SQL = DISTINCT_TWEETS_SQL + """
, blocked AS (
  SELECT DISTINCT lower(regexp_replace(trim(word), '^#', '')) AS tag FROM side_words WHERE list_name = 'blocked_tags'
), tweet_tags AS (
  SELECT tweet_id, user_id, unnest(hashtags) AS tag FROM tweets
)
SELECT DISTINCT tt.tweet_id, tt.user_id, tt.tag FROM tweet_tags tt JOIN blocked b ON b.tag = tt.tag
"""

USER_PROFILE_LATEST_SQL = DISTINCT_TWEETS_SQL + """
SELECT user_id, screen_name, followers_count, lang, as_of FROM (
  SELECT user_id, json_extract_string(j, '$.user.screen_name') AS screen_name,
         TRY_CAST(json_extract_string(j, '$.user.followers_count') AS BIGINT) AS followers_count,
         json_extract_string(j, '$.user.lang') AS lang, created_at AS as_of,
         row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, tweet_id DESC) AS rn
  FROM tweets)
WHERE rn = 1
"""
