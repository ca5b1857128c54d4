"""Expected-result SQL (DuckDB dialect) stating what the jobs that rewrite the collected stream return."""

from .tweet_reports_sql import DISTINCT_TWEETS_SQL

TWEET_ARCHIVE_INDEX_SQL = DISTINCT_TWEETS_SQL + """
, sizes AS (SELECT line_id, octet_length(encode(value)) AS n_bytes FROM tweet_lines),
places AS (
  SELECT line_id, n_bytes, CAST(coalesce(sum(n_bytes + 1) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS place
  FROM sizes
)
SELECT p.line_id, r.tweet_id, place // 1048576 AS file_no, place - min(place) OVER (PARTITION BY place // 1048576) AS start_byte, n_bytes
FROM places p LEFT JOIN ranked r USING (line_id)
"""

PURGED_FILES_SQL = DISTINCT_TWEETS_SQL + """
, deleted AS (
  SELECT DISTINCT CAST(json_extract_string(value, '$.delete.status.id') AS BIGINT) AS id FROM tweet_lines
  WHERE CASE WHEN json_valid(value) THEN json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT') END
), marked AS (
  SELECT file_path, octet_length(encode(value)) + 1 AS bytes,
         coalesce(r.tweet_id IN (SELECT id FROM deleted), false) AS own,
         coalesce(TRY_CAST(json_extract_string(r.j, '$.retweeted_status.id') AS BIGINT) IN (SELECT id FROM deleted), false) AS retweet
  FROM tweet_lines LEFT JOIN (SELECT line_id, tweet_id, j FROM ranked) r USING (line_id)
)
SELECT file_path, count(*) FILTER (WHERE NOT own AND NOT retweet) AS kept, count(*) FILTER (WHERE own) AS deleted,
       count(*) FILTER (WHERE retweet AND NOT own) AS retweets,
       CAST(coalesce(sum(bytes) FILTER (WHERE NOT own AND NOT retweet), 0) AS BIGINT) AS kept_bytes
FROM marked GROUP BY file_path
"""

SHAREABLE_TWEETS_SQL = DISTINCT_TWEETS_SQL + """
, numbered AS (
  SELECT tweet_id, user_id, text, row_number() OVER (ORDER BY tweet_id) AS tweet_no,
         TRY_CAST(json_extract_string(j, '$.in_reply_to_status_id') AS BIGINT) AS answers
  FROM tweets
), accounts AS (SELECT user_id, row_number() OVER (ORDER BY min(tweet_no)) AS account_no FROM numbered GROUP BY user_id)
SELECT n.tweet_no, account_no, a.tweet_no AS reply_to_no, regexp_replace(n.text, '@[A-Za-z0-9_]+', '@user', 'g') AS text
FROM numbered n JOIN accounts USING (user_id) LEFT JOIN numbered a ON a.tweet_id = n.answers
"""
