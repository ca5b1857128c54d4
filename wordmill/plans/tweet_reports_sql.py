"""Expected-result SQL (DuckDB dialect) stating what the tweet reports return.

Each constant is a complete query over a view named ``tweet_lines`` (and
``side_words`` where used).  The test suite runs them in DuckDB and compares
the results with the Spark reports.  They share one definition of a tweet:
a strictly valid JSON object line with an integer ``id`` and an object
``user`` with an integer ``id``, one row per id from its smallest ``line_id``.
"""

DISTINCT_TWEETS_SQL = """
WITH tweet_rows AS (
  SELECT line_id, file_path, received_at, value
  FROM tweet_lines
  WHERE coalesce(CASE WHEN json_valid(value) THEN
          json_type(value) = 'OBJECT'
          AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
          AND json_type(value, '$.user') = 'OBJECT'
          AND json_type(value, '$.user.id') IN ('BIGINT', 'UBIGINT') END, false)
), ranked AS (
  SELECT line_id, received_at, CAST(value AS JSON) AS j,
         CAST(json_extract_string(value, '$.id') AS BIGINT) AS tweet_id,
         row_number() OVER (PARTITION BY CAST(json_extract_string(value, '$.id') AS BIGINT) ORDER BY line_id) AS rn
  FROM tweet_rows
), tweets AS (
  SELECT line_id, received_at, j, tweet_id,
         CAST(json_extract_string(j, '$.user.id') AS BIGINT) AS user_id,
         epoch_ms(TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS BIGINT)) AS created_at,
         CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
         list_distinct(list_transform(json_extract_string(j, '$.entities.hashtags[*].text'), lambda x: lower(x))) AS hashtags,
         list_distinct(list_transform(json_extract(j, '$.entities.user_mentions[*].id'),
                       lambda x: TRY_CAST(CAST(x AS VARCHAR) AS BIGINT))) AS mention_ids
  FROM ranked WHERE rn = 1
), tweet_words AS (
  SELECT tweet_id, user_id, created_at,
         unnest(list_transform(regexp_extract_all(coalesce(text, ''), '[A-Za-z]{3,}'), lambda w: lower(w))) AS word
  FROM tweets
)
"""

HASHTAG_COUNTS_SQL = DISTINCT_TWEETS_SQL + """
SELECT tag, count(*) AS tweets, count(DISTINCT user_id) AS users
FROM (SELECT tweet_id, user_id, unnest(hashtags) AS tag FROM tweets)
GROUP BY tag
"""

MENTION_COUNTS_SQL = DISTINCT_TWEETS_SQL + """
SELECT dst AS user_id, count(*) AS mentions, count(DISTINCT src) AS mentioners
FROM (SELECT tweet_id, user_id AS src, unnest(mention_ids) AS dst FROM tweets)
WHERE dst IS NOT NULL
GROUP BY dst
"""

MENTION_GRAPH_EDGES_SQL = DISTINCT_TWEETS_SQL + """
SELECT src, dst, count(*) AS weight
FROM (SELECT tweet_id, user_id AS src, unnest(mention_ids) AS dst FROM tweets)
WHERE dst IS NOT NULL
GROUP BY src, dst
"""

TWEETS_PER_LANGUAGE_SQL = DISTINCT_TWEETS_SQL + """
SELECT lang, count(*) AS tweets, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT json_extract_string(j, '$.lang') AS lang FROM tweets)
GROUP BY lang
"""

TWEETS_PER_SOURCE_SQL = DISTINCT_TWEETS_SQL + """
SELECT source, count(*) AS tweets, count(DISTINCT user_id) AS users
FROM (SELECT user_id, json_extract_string(j, '$.source') AS source FROM tweets)
GROUP BY source
"""

TWEETS_PER_HOUR_SQL = DISTINCT_TWEETS_SQL + """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS tweets, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE json_type(j, '$.retweeted_status') = 'OBJECT') AS retweets
FROM tweets WHERE created_at IS NOT NULL
GROUP BY 1
"""

USER_ACTIVITY_SQL = DISTINCT_TWEETS_SQL + """
SELECT user_id, count(*) AS tweets, min(created_at) AS first_at, max(created_at) AS last_at,
       max(TRY_CAST(json_extract_string(j, '$.user.followers_count') AS BIGINT)) AS max_followers,
       count(TRY_CAST(json_extract_string(j, '$.in_reply_to_status_id') AS BIGINT)) AS replies
FROM tweets
GROUP BY user_id
"""

LATE_ARRIVAL_REPORT_SQL = DISTINCT_TWEETS_SQL + """
SELECT CAST(created_at AS DATE) AS day, count(*) AS tweets,
       count(*) FILTER (WHERE epoch_us(CAST(received_at AS TIMESTAMP)) - epoch_us(created_at) > 3600000000) AS late,
       CAST(floor(max(epoch_us(CAST(received_at AS TIMESTAMP)) - epoch_us(created_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM tweets WHERE created_at IS NOT NULL
GROUP BY 1
"""

TOP_ACCOUNTS_SQL = DISTINCT_TWEETS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY tweets DESC, user_id) AS INTEGER) AS rank, user_id, tweets, screen_name
FROM (SELECT user_id, count(*) AS tweets,
             arg_max(json_extract_string(j, '$.user.screen_name'), tweet_id) AS screen_name
      FROM tweets GROUP BY user_id)
ORDER BY tweets DESC, user_id
LIMIT 50
"""

LOWERCASE_WORD_COUNT_SQL = DISTINCT_TWEETS_SQL + """
SELECT word, count(*) AS cnt, count(DISTINCT tweet_id) AS tweets
FROM tweet_words GROUP BY word
"""

TOP_WORDS_PER_DAY_SQL = DISTINCT_TWEETS_SQL + """
SELECT day, CAST(rank AS INTEGER) AS rank, word, cnt FROM (
  SELECT day, word, cnt, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, word) AS rank
  FROM (SELECT CAST(created_at AS DATE) AS day, word, count(*) AS cnt
        FROM tweet_words WHERE created_at IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

HOURLY_TOP_HASHTAGS_SQL = DISTINCT_TWEETS_SQL + """
SELECT hour, CAST(rank AS INTEGER) AS rank, tag, tweets FROM (
  SELECT hour, tag, tweets, row_number() OVER (PARTITION BY hour ORDER BY tweets DESC, tag) AS rank
  FROM (SELECT date_trunc('hour', created_at) AS hour, tag, count(*) AS tweets
        FROM (SELECT created_at, unnest(hashtags) AS tag FROM tweets)
        WHERE created_at IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

REPLY_COUNTS_SQL = DISTINCT_TWEETS_SQL + """
SELECT r.tweet_id, r.replies, r.repliers, (t.tweet_id IS NOT NULL) AS target_seen
FROM (SELECT TRY_CAST(json_extract_string(j, '$.in_reply_to_status_id') AS BIGINT) AS tweet_id,
             count(*) AS replies, count(DISTINCT user_id) AS repliers
      FROM tweets GROUP BY 1) r
LEFT JOIN (SELECT tweet_id FROM tweets) t ON r.tweet_id = t.tweet_id
WHERE r.tweet_id IS NOT NULL
"""

BIGRAM_COUNTS_SQL = DISTINCT_TWEETS_SQL + """
SELECT w[i] AS w1, w[i + 1] AS w2, count(*) AS cnt
FROM (SELECT list_transform(regexp_extract_all(coalesce(text, ''), '[A-Za-z]{3,}'), lambda x: lower(x)) AS w FROM tweets) t,
     range(1, len(w)) AS r(i)
GROUP BY 1, 2
"""

HASHTAG_COOCCURRENCE_SQL = DISTINCT_TWEETS_SQL + """
SELECT a.tag AS tag1, b.tag AS tag2, count(*) AS tweets
FROM (SELECT tweet_id, unnest(hashtags) AS tag FROM tweets) a
JOIN (SELECT tweet_id, unnest(hashtags) AS tag FROM tweets) b ON a.tweet_id = b.tweet_id AND a.tag < b.tag
GROUP BY 1, 2
"""

NEW_WORDS_PER_DAY_SQL = DISTINCT_TWEETS_SQL + """
, day_words AS (SELECT CAST(created_at AS DATE) AS day, word FROM tweet_words WHERE created_at IS NOT NULL),
first_day AS (SELECT word, min(day) AS day FROM day_words GROUP BY word),
days AS (SELECT DISTINCT CAST(created_at AS DATE) AS day FROM tweets WHERE created_at IS NOT NULL)
SELECT d.day, CAST(count(f.word) AS BIGINT) AS new_words,
       CAST(sum(count(f.word)) OVER (ORDER BY d.day) AS BIGINT) AS vocabulary
FROM days d LEFT JOIN first_day f ON f.day = d.day
GROUP BY d.day
"""

URL_HOST_COUNTS_SQL = DISTINCT_TWEETS_SQL + """
SELECT host, count(*) AS tweets FROM (
  SELECT DISTINCT tweet_id, lower(regexp_extract(u, '^.*?://([^/]*)', 1)) AS host
  FROM (SELECT tweet_id, unnest(json_extract_string(j, '$.entities.urls[*].expanded_url')) AS u FROM tweets)
  WHERE contains(u, '://'))
GROUP BY host
"""

GEO_GRID_COUNTS_SQL = DISTINCT_TWEETS_SQL + """
SELECT CAST(floor(lon) AS INTEGER) AS lon_cell, CAST(floor(lat) AS INTEGER) AS lat_cell, count(*) AS tweets
FROM (SELECT TRY_CAST(json_extract_string(j, '$.coordinates.coordinates[0]') AS DOUBLE) AS lon,
             TRY_CAST(json_extract_string(j, '$.coordinates.coordinates[1]') AS DOUBLE) AS lat
      FROM tweets
      WHERE json_type(j, '$.coordinates') = 'OBJECT' AND json_type(j, '$.coordinates.coordinates') = 'ARRAY'
        AND json_array_length(j, '$.coordinates.coordinates') = 2)
WHERE lon IS NOT NULL AND lat IS NOT NULL
GROUP BY 1, 2
"""

RETWEET_COUNTS_SQL = DISTINCT_TWEETS_SQL + """
SELECT r.tweet_id, r.retweets, r.retweeters, (t.tweet_id IS NOT NULL) AS original_seen
FROM (SELECT TRY_CAST(json_extract_string(j, '$.retweeted_status.id') AS BIGINT) AS tweet_id,
             count(*) AS retweets, count(DISTINCT user_id) AS retweeters
      FROM tweets WHERE json_type(j, '$.retweeted_status') = 'OBJECT' GROUP BY 1) r
LEFT JOIN (SELECT tweet_id FROM tweets) t ON r.tweet_id = t.tweet_id
WHERE r.tweet_id IS NOT NULL
"""

MUTUAL_MENTIONS_SQL = DISTINCT_TWEETS_SQL + """
, e AS (SELECT src, dst, count(*) AS w
        FROM (SELECT tweet_id, user_id AS src, unnest(mention_ids) AS dst FROM tweets)
        WHERE dst IS NOT NULL AND dst <> src GROUP BY src, dst)
SELECT a.src AS u1, a.dst AS u2, a.w AS u1_to_u2, b.w AS u2_to_u1
FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

BIGRAM_RELATIVE_FREQUENCY_SQL = DISTINCT_TWEETS_SQL + """
, b AS (
  SELECT w[i] AS w1, w[i + 1] AS w2, count(*) AS cnt
  FROM (SELECT list_transform(regexp_extract_all(coalesce(text, ''), '[A-Za-z]{3,}'), lambda x: lower(x)) AS w FROM tweets) t,
       range(1, len(w)) AS r(i)
  GROUP BY 1, 2)
SELECT w1, w2, cnt, cnt / sum(cnt) OVER (PARTITION BY w1) AS freq FROM b
"""

WORD_COOCCURRENCE_PAIRS_SQL = DISTINCT_TWEETS_SQL + """
, s AS (SELECT tweet_id, list_distinct(list_transform(regexp_extract_all(coalesce(text, ''), '[A-Za-z]{3,}'),
                                                     lambda x: lower(x))) AS ws FROM tweets),
u AS (SELECT tweet_id, unnest(ws) AS w FROM s)
SELECT a.w AS w1, b.w AS w2, count(*) AS tweets
FROM u a JOIN u b ON a.tweet_id = b.tweet_id AND a.w < b.w
GROUP BY 1, 2
"""

INVERTED_INDEX_SQL = DISTINCT_TWEETS_SQL + """
SELECT word, count(*) AS df, list_sort(list(tweet_id)) AS postings
FROM (SELECT DISTINCT tweet_id, word FROM tweet_words)
GROUP BY word
"""

TFIDF_TERMS_PER_DAY_SQL = DISTINCT_TWEETS_SQL + """
, tf AS (SELECT CAST(created_at AS DATE) AS day, word, count(*) AS cnt FROM tweet_words
         WHERE created_at IS NOT NULL GROUP BY 1, 2),
d AS (SELECT word, count(*) AS d FROM tf GROUP BY word),
nd AS (SELECT count(DISTINCT CAST(created_at AS DATE)) AS n FROM tweets WHERE created_at IS NOT NULL),
scored AS (SELECT tf.day, tf.word, tf.cnt * ln(nd.n / d.d) AS score FROM tf JOIN d USING (word), nd)
SELECT day, CAST(rank AS INTEGER) AS rank, word, score FROM (
  SELECT day, word, score, row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS rank
  FROM scored WHERE score > 0)
WHERE rank <= 20
"""

TRENDING_HASHTAGS_SQL = DISTINCT_TWEETS_SQL + """
, n AS (SELECT date_trunc('hour', created_at) AS hour, tag, count(*) AS tweets
        FROM (SELECT created_at, unnest(hashtags) AS tag FROM tweets) WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT a.tag, a.hour, a.tweets, coalesce(sum(b.tweets), 0) / 24.0 AS baseline
FROM n a LEFT JOIN n b ON a.tag = b.tag AND b.hour >= a.hour - INTERVAL 24 HOUR AND b.hour < a.hour
GROUP BY a.tag, a.hour, a.tweets
HAVING a.tweets >= 10 AND a.tweets >= 3 * (coalesce(sum(b.tweets), 0) / 24.0)
"""

LIST_INPUT_TREE_SQL = """
SELECT file_path, count(*) AS n_lines, CAST(sum(octet_length(encode(value)) + 1) AS BIGINT) AS n_bytes
FROM tweet_lines WHERE NOT regexp_matches(substr(file_path, length('/data/tweets/') + 1), '(^|/)[_.]')
GROUP BY file_path
"""

TWEET_TABLES_SQL = DISTINCT_TWEETS_SQL + """
, entries AS (
  SELECT table_name, tweet_id, entry FROM (
    SELECT 'hashtags' AS table_name, tweet_id, unnest(json_extract(j, '$.entities.hashtags[*]')) AS entry FROM tweets
    UNION ALL SELECT 'mentions', tweet_id, unnest(json_extract(j, '$.entities.user_mentions[*]')) FROM tweets
    UNION ALL SELECT 'links', tweet_id, unnest(json_extract(j, '$.entities.urls[*]')) FROM tweets)
  WHERE json_type(entry) = 'OBJECT'
), named AS (SELECT unnest(['hashtags', 'mentions', 'links']) AS table_name)
SELECT 'tweets' AS table_name, count(*) AS n_rows, count(*) AS tweets, 0 AS unmatched FROM tweets
UNION ALL SELECT 'accounts', count(DISTINCT user_id), count(*), 0 FROM tweets
UNION ALL
SELECT n.table_name, count(e.tweet_id), count(DISTINCT e.tweet_id),
       count(e.tweet_id) FILTER (n.table_name = 'mentions' AND u.user_id IS NULL)
FROM named n LEFT JOIN entries e ON e.table_name = n.table_name
LEFT JOIN (SELECT DISTINCT user_id FROM tweets) u ON u.user_id = TRY_CAST(json_extract_string(e.entry, '$.id') AS BIGINT)
GROUP BY n.table_name
"""
