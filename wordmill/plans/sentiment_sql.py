"""Expected-result SQL (DuckDB dialect) for the sentiment reports.

Each constant is a complete query over views named ``tweet_lines``,
``side_words`` and ``tweet_labels``; the tests compare them with Spark.
"""

from .tweet_reports_sql import DISTINCT_TWEETS_SQL

LEXICON_SQL = """
, lexicon AS (
  SELECT word, coalesce(max(weight) FILTER (WHERE list_name = 'positive'), 0)
             - coalesce(max(weight) FILTER (WHERE list_name = 'negative'), 0) AS score
  FROM (SELECT lower(trim(word)) AS word, list_name, weight FROM side_words
        WHERE list_name IN ('positive', 'negative') AND weight IS NOT NULL)
  GROUP BY word
), scored AS (
  SELECT t.tweet_id, t.created_at, json_extract_string(t.j, '$.lang') AS lang,
         coalesce(sum(l.score), 0.0) AS score, CAST(count(l.word) AS INTEGER) AS matched
  FROM tweets t
  LEFT JOIN (SELECT tweet_id, unnest(list_transform(regexp_extract_all(coalesce(text, ''), '[A-Za-z]{3,}'),
                                                     lambda x: lower(x))) AS word FROM tweets) w
         ON w.tweet_id = t.tweet_id
  LEFT JOIN lexicon l ON l.word = w.word
  GROUP BY t.tweet_id, t.created_at, lang
)
"""

TWEET_SENTIMENT_SCORES_SQL = DISTINCT_TWEETS_SQL + LEXICON_SQL + """
SELECT tweet_id, CAST(score AS DOUBLE) AS score, matched FROM scored
"""

DAILY_SENTIMENT_SQL = DISTINCT_TWEETS_SQL + LEXICON_SQL + """
SELECT CAST(created_at AS DATE) AS day, lang, count(*) AS tweets, avg(score) AS avg_score,
       count(*) FILTER (WHERE score > 0) AS positive, count(*) FILTER (WHERE score < 0) AS negative
FROM scored WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""

LABEL_CONSENSUS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM tweet_labels),
per AS (SELECT tweet_id, label, count(*) AS n FROM rows WHERE label IS NOT NULL GROUP BY 1, 2),
agg AS (SELECT tweet_id, sum(n) AS votes, max(n) AS top FROM per GROUP BY 1)
SELECT a.tweet_id, CAST(a.votes AS BIGINT) AS votes,
       CASE WHEN count(*) = 1 THEN min(p.label) END AS label,
       a.top / a.votes AS agreement
FROM agg a JOIN per p ON p.tweet_id = a.tweet_id AND p.n = a.top
GROUP BY a.tweet_id, a.votes, a.top
"""
