"""Expected-result SQL (DuckDB dialect) for the graph reports, using recursive CTEs.

Each constant is a complete query over a view named ``tweet_lines``; the
tests compare them with the Spark reports.
"""

from .tweet_reports_sql import DISTINCT_TWEETS_SQL

_RECURSIVE_TWEETS = DISTINCT_TWEETS_SQL.replace("WITH tweet_rows AS", "WITH RECURSIVE tweet_rows AS", 1)

REPLY_NODES_SQL = _RECURSIVE_TWEETS + """
, replies AS (
  SELECT tweet_id, user_id, TRY_CAST(json_extract_string(j, '$.in_reply_to_status_id') AS BIGINT) AS reply_to
  FROM tweets
), nodes AS (
  SELECT r.tweet_id, r.user_id, r.reply_to, (p.tweet_id IS NOT NULL) AS parent_in
  FROM replies r LEFT JOIN (SELECT tweet_id FROM tweets) p ON p.tweet_id = r.reply_to
), chain(tweet_id, cur, depth) AS (
  SELECT tweet_id, tweet_id, 0 FROM nodes
  UNION ALL
  SELECT c.tweet_id, n.reply_to, c.depth + 1 FROM chain c JOIN nodes n ON n.tweet_id = c.cur WHERE n.parent_in
), roots AS (
  SELECT c.tweet_id, arg_max(c.cur, c.depth) AS root_id, CAST(max(c.depth) AS INTEGER) AS depth
  FROM chain c GROUP BY c.tweet_id
)
"""

REPLY_CHAIN_ROOTS_SQL = REPLY_NODES_SQL + """
SELECT r.tweet_id, r.root_id, r.depth, (n.reply_to IS NOT NULL AND NOT n.parent_in) AS root_missing
FROM roots r JOIN nodes n ON n.tweet_id = r.root_id
"""

CONVERSATION_SIZES_SQL = REPLY_NODES_SQL + """
SELECT r.root_id, count(*) AS tweets, count(DISTINCT n.user_id) AS participants, CAST(max(r.depth) AS INTEGER) AS max_depth
FROM roots r JOIN nodes n ON n.tweet_id = r.tweet_id
GROUP BY r.root_id HAVING count(*) > 1
"""

MENTION_DISTANCES_SQL = _RECURSIVE_TWEETS + """
, mentions AS (
  SELECT user_id AS a, b FROM (SELECT user_id, unnest(mention_ids) AS b FROM tweets) WHERE b <> user_id
), contacts AS (SELECT a, b FROM mentions UNION SELECT b, a FROM mentions),
reach(v, steps) AS (
  SELECT * FROM (SELECT b, 0 FROM mentions GROUP BY b ORDER BY count(*) DESC, b LIMIT 1)
  UNION
  SELECT c.b, r.steps + 1 FROM reach r JOIN contacts c ON c.a = r.v WHERE r.steps < 40
)
SELECT v AS user_id, min(steps) AS steps FROM reach GROUP BY v
"""

ACCOUNT_COMPONENTS_SQL = _RECURSIVE_TWEETS + """
, edges AS (
  SELECT user_id AS a, m AS b FROM (SELECT user_id, unnest(mention_ids) AS m FROM tweets) WHERE m IS NOT NULL
  UNION
  SELECT user_id, TRY_CAST(json_extract_string(j, '$.in_reply_to_user_id') AS BIGINT) FROM tweets
  WHERE TRY_CAST(json_extract_string(j, '$.in_reply_to_user_id') AS BIGINT) IS NOT NULL
), und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
verts AS (SELECT user_id AS v FROM tweets UNION SELECT a FROM und UNION SELECT b FROM und),
reach(v, r) AS (
  SELECT v, v FROM verts
  UNION
  SELECT reach.v, und.b FROM reach JOIN und ON und.a = reach.r
), comp AS (SELECT v, min(r) AS component FROM reach GROUP BY v)
SELECT v AS user_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

COPIED_POST_GROUPS_SQL = _RECURSIVE_TWEETS + """
, sets AS (
  SELECT tweet_id, user_id, list_sort(list_distinct(list_transform(
           regexp_extract_all(coalesce(text, ''), '[A-Za-z]{3,}'), lambda w: lower(w)))) AS ws
  FROM tweets
), texts AS (SELECT ws, min(tweet_id) AS id FROM sets WHERE len(ws) >= 5 GROUP BY ws),
shared AS (
  SELECT x.id AS a, y.id AS b, x.n AS na, y.n AS nb, count(*) AS common
  FROM (SELECT id, len(ws) AS n, unnest(ws) AS w FROM texts) x JOIN (SELECT id, len(ws) AS n, unnest(ws) AS w FROM texts) y ON x.w = y.w
  WHERE x.id <> y.id GROUP BY ALL
), links AS (SELECT a, b FROM shared WHERE 5 * common >= 4 * (na + nb - common)),
reach(v, r) AS (
  SELECT id, id FROM texts UNION SELECT reach.v, links.b FROM reach JOIN links ON links.a = reach.r
), groups AS (SELECT v, min(r) AS group_id FROM reach GROUP BY v),
members AS (SELECT s.tweet_id, s.user_id, g.group_id FROM sets s JOIN texts t ON t.ws = s.ws JOIN groups g ON g.v = t.id)
SELECT tweet_id, group_id, tweets, accounts FROM members JOIN (
  SELECT group_id, count(*) AS tweets, count(DISTINCT user_id) AS accounts FROM members GROUP BY group_id HAVING count(*) > 1) USING (group_id)
"""
