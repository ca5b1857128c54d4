"""Expected-result SQL (DuckDB dialect) stating what the activity and loading reports return."""

TIMED_LINES_SQL = """
WITH timed_lines AS (
  SELECT line_id, received_at, CAST(json_extract_string(value, '$.id') AS BIGINT) AS tweet_id,
         CAST(json_extract_string(value, '$.user.id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(value, '$.in_reply_to_status_id') AS BIGINT) AS answers,
         CAST(json_extract_string(value, '$.timestamp_ms') AS BIGINT) AS ms
  FROM tweet_lines
  WHERE coalesce(CASE WHEN json_valid(value) THEN
          json_type(value) = 'OBJECT'
          AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
          AND json_type(value, '$.user') = 'OBJECT'
          AND json_type(value, '$.user.id') IN ('BIGINT', 'UBIGINT')
          AND regexp_full_match(json_extract_string(value, '$.timestamp_ms'), '-?[0-9]+') END, false)
), timed AS (
  SELECT * FROM timed_lines QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY line_id) = 1
)"""

ACCOUNT_SESSIONS_SQL = TIMED_LINES_SQL + """
, gaps AS (
  SELECT user_id, ms, CASE WHEN ms - lag(ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS starts
  FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY ms)
), numbered AS (
  SELECT user_id, ms, sum(starts) OVER (PARTITION BY user_id ORDER BY ms ROWS UNBOUNDED PRECEDING) AS session FROM gaps
)
SELECT user_id, epoch_ms(min(ms)) AS started_at, epoch_ms(max(ms)) AS ended_at, count(*) AS tweets
FROM numbered GROUP BY user_id, session
"""

REPLY_RESPONSE_TIMES_SQL = TIMED_LINES_SQL + """
SELECT a.user_id, count(*) AS answers, median(a.ms - b.ms) / 1000 AS median_seconds
FROM timed a JOIN timed b ON a.answers = b.tweet_id AND a.user_id <> b.user_id
GROUP BY a.user_id
"""

DAILY_TWEET_LOAD_SQL = TIMED_LINES_SQL + """
, days AS (
  SELECT CAST(received_at AS DATE) AS load_day, count(*) AS lines FROM tweet_lines GROUP BY 1
), kept AS (
  SELECT *, CAST(received_at AS DATE) AS load_day, CAST(epoch_ms(ms) AS DATE) AS event_day
  FROM timed_lines
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY CAST(received_at AS DATE), line_id) = 1
), new AS (
  SELECT load_day, count(*) AS n, count(*) FILTER (WHERE event_day < load_day) AS late, count(DISTINCT event_day) AS days
  FROM kept GROUP BY 1
), tweet_lines_of AS (
  SELECT CAST(received_at AS DATE) AS load_day, count(*) AS n FROM timed_lines GROUP BY 1
)
SELECT load_day, lines, coalesce(new.n, 0) AS new_tweets, coalesce(t.n, 0) - coalesce(new.n, 0) AS repeated,
       lines - coalesce(t.n, 0) AS other, coalesce(late, 0) AS late, coalesce(days, 0) AS days
FROM days LEFT JOIN new USING (load_day) LEFT JOIN tweet_lines_of t USING (load_day)
"""
