"""Expected-result SQL (DuckDB dialect) for the final results of the streaming jobs.

After all lines have arrived, each stream's output equals a batch query over
the whole ``tweet_lines`` view; these constants state those queries.
"""

from ..plans.stream_tables_sql import APPLY_DELETE_NOTICES_SQL, LINE_KINDS_SQL
from ..plans.tweet_reports_sql import DISTINCT_TWEETS_SQL

STREAM_FIRST_COPIES_SQL = DISTINCT_TWEETS_SQL + """
SELECT tweet_id, line_id, CAST(received_at AS TIMESTAMP) AS received_at FROM tweets
"""

STREAM_HOURLY_HASHTAGS_SQL = DISTINCT_TWEETS_SQL + """
SELECT date_trunc('hour', created_at) AS window_start, tag, count(*) AS tweets
FROM (SELECT created_at, unnest(hashtags) AS tag FROM tweets
      WHERE created_at IS NOT NULL AND CAST(received_at AS TIMESTAMP) <= created_at + INTERVAL 2 HOUR)
GROUP BY 1, 2
"""

STREAM_TWEETS_PER_MINUTE_SQL = LINE_KINDS_SQL + """
SELECT date_trunc('minute', CAST(k.received_at AS TIMESTAMP)) AS minute, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'tweet') AS tweets, count(*) FILTER (WHERE kind = 'delete') AS deletes
FROM (SELECT kinds.*, t.received_at FROM kinds JOIN tweet_lines t USING (line_id)) k
GROUP BY 1
"""

STREAM_LIVE_TWEETS_SQL = "SELECT tweet_id, user_id FROM (" + APPLY_DELETE_NOTICES_SQL + ")"

STREAM_REPLY_MATCHES_SQL = DISTINCT_TWEETS_SQL + """
, copies AS (
  SELECT tweet_id, CAST(received_at AS TIMESTAMP) AS received_at, TRY_CAST(json_extract_string(j, '$.in_reply_to_status_id') AS BIGINT) AS answers
  FROM ranked
)
SELECT r.tweet_id AS reply_id, a.tweet_id AS answered_id, min(greatest(r.received_at, a.received_at)) AS matched_at
FROM copies r JOIN copies a ON a.tweet_id = r.answers AND a.tweet_id <> r.tweet_id
WHERE abs(epoch_us(r.received_at) - epoch_us(a.received_at)) <= 86400000000
GROUP BY ALL
"""
