"""Expected-result SQL (DuckDB dialect) stating what the corpus reports return.

Each constant is a complete query over a view named ``text_lines`` (and
``side_words`` where used); the tests compare them with the Spark reports.
"""

TOKENIZE_LINES_SQL = """
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, w[i] AS word
FROM (SELECT line_id, regexp_extract_all(value, '[A-Za-z]{3,}') AS w FROM text_lines) t,
     range(1, len(w) + 1) AS r(i)
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word FROM text_lines)
GROUP BY word
"""

WORD_LENGTH_HISTOGRAM_SQL = """
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS occurrences, count(DISTINCT word) AS distinct_words
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word FROM text_lines)
GROUP BY 1
"""

COLLECTION_WORD_COUNTS_SQL = """
SELECT collection, word, count(*) AS cnt
FROM (SELECT split_part(substr(file_path, length('/data/corpus/') + 1), '/', 1) AS collection,
             unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word
      FROM text_lines WHERE starts_with(file_path, '/data/corpus/'))
GROUP BY 1, 2
"""

WORD_COUNT_BY_LANG_FOLDER_SQL = """
SELECT lang, word, count(*) AS cnt
FROM (SELECT CASE WHEN regexp_matches(file_path, '(^|/)lang=[^/]*/')
                  THEN regexp_extract(file_path, '(^|/)lang=([^/]*)/', 2) END AS lang,
             unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word
      FROM text_lines)
GROUP BY 1, 2
"""

DOCUMENT_FREQUENCY_SQL = """
SELECT word, count(DISTINCT file_path) AS files, count(DISTINCT line_id) AS lines, count(*) AS cnt
FROM (SELECT file_path, line_id, unnest(list_transform(regexp_extract_all(value, '[A-Za-z]{3,}'), lambda x: lower(x))) AS word
      FROM text_lines)
GROUP BY word
"""

SIDE_LIST_LOOKUP_SQL = """
WITH counts AS (
  SELECT word, count(*) AS cnt
  FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word FROM text_lines)
  GROUP BY word
), lists AS (
  SELECT word, list_sort(list(DISTINCT list_name)) AS lists FROM side_words GROUP BY word
)
SELECT c.word, c.cnt, coalesce(l.lists, []::VARCHAR[]) AS lists
FROM counts c LEFT JOIN lists l ON c.word = l.word
"""

FILE_LINE_STATS_SQL = """
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(value, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}\\x{001C}-\\x{001F}]*$')) AS blank_lines,
       CAST(sum(octet_length(encode(value)) + 1) AS BIGINT) AS bytes,
       CAST(max(length(value)) AS INTEGER) AS max_chars,
       CAST(sum(len(regexp_extract_all(value, '[A-Za-z]{3,}'))) AS BIGINT) AS words
FROM text_lines GROUP BY file_path
"""

TREE_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word FROM text_lines
      WHERE NOT regexp_matches(substr(file_path, length('/data/corpus/') + 1), '(^|/)[_.]'))
GROUP BY word
"""

TEXT_LINES_AS_READ_SQL = """
SELECT file_path, line_offset,
       CASE WHEN line_offset = 0 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS value
FROM text_lines
"""

STOP_WORD_FILTERED_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word FROM text_lines)
WHERE word NOT IN (SELECT word FROM side_words WHERE list_name = 'stop')
GROUP BY word
"""

WORD_COUNT_INT_SQL = """
SELECT word, CAST(count(*) AS INTEGER) AS cnt
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_TOTALS_SQL = """
SELECT count(*) AS distinct_words, CAST(sum(cnt) AS BIGINT) AS words
FROM (SELECT word, count(*) AS cnt
      FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word FROM text_lines) GROUP BY word)
"""

USER_MAP_FUNCTION_SQL = """
SELECT line_id, unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word, 1 AS one FROM text_lines
"""

UNICODE_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(value, '\\pL{3,}')) AS word FROM text_lines)
GROUP BY word
"""

REPEATED_LINES_SQL = """
SELECT line, count(*) AS occurrences, count(DISTINCT file_path) AS files
FROM (SELECT file_path,
             regexp_replace(value, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}\\x{001C}-\\x{001F}]+|[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}\\x{001C}-\\x{001F}]+$', '', 'g') AS line
      FROM text_lines)
WHERE line <> ''
GROUP BY line HAVING count(*) >= 2
"""

DOCUMENT_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z]{3,}')) AS word FROM documents)
GROUP BY word
"""

WORD_FREQUENCY_SPECTRUM_SQL = """
SELECT cnt AS occurrences, count(*) AS words
FROM (SELECT count(*) AS cnt
      FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word FROM text_lines)
      GROUP BY word)
GROUP BY cnt
"""

DOCUMENT_SEARCH_SQL = """
WITH docs AS (
  SELECT doc_id, list_transform(regexp_extract_all(text, '[A-Za-z]{3,}'), lambda w: lower(w)) AS words FROM documents
), sizes AS (
  SELECT doc_id, len(words) AS size, avg(len(words)) OVER () AS mean, count(*) OVER () AS n FROM docs WHERE len(words) > 0
), tf AS (
  SELECT doc_id, word, count(*) AS tf FROM (SELECT doc_id, unnest(words) AS word FROM docs) GROUP BY ALL
), df AS (
  SELECT word, count(*) AS df FROM tf GROUP BY word
), terms AS (
  SELECT DISTINCT item_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]{3,}'))) AS word FROM benchmark
), scores AS (
  SELECT item_id, doc_id,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * size / mean))), 6) AS score
  FROM terms JOIN tf USING (word) JOIN df USING (word) JOIN sizes USING (doc_id)
  GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores
QUALIFY rank <= 10
"""

VOCABULARY_COVERAGE_SQL = """
WITH c AS (
  SELECT word, count(*) AS cnt
  FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word FROM text_lines) GROUP BY word
)
SELECT row_number() OVER w AS rank, word, cnt, sum(cnt) OVER (w ROWS UNBOUNDED PRECEDING) / sum(cnt) OVER () AS coverage
FROM c WINDOW w AS (ORDER BY cnt DESC, word)
"""

KEYWORD_IN_CONTEXT_SQL = """
WITH keywords AS (
  SELECT DISTINCT lower(trim(word)) AS word FROM side_words
  WHERE list_name IN ('positive', 'negative') AND regexp_full_match(trim(word), '[A-Za-z]{3,}')
), pieces AS (
  SELECT line_id, value, regexp_extract_all(value, '[A-Za-z]+|[^A-Za-z]+') AS parts FROM text_lines
), placed AS (
  SELECT line_id, value, unnest(parts) AS part, generate_subscripts(parts, 1) AS i FROM pieces
), starts AS (
  SELECT line_id, value, part,
         1 + coalesce(sum(len(part)) OVER (PARTITION BY line_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM placed
)
SELECT line_id, CAST(start AS INTEGER) AS position, part AS keyword,
       value[CAST(greatest(1, start - 40) AS BIGINT):CAST(start AS BIGINT) - 1] AS before,
       substr(value, CAST(start AS BIGINT) + len(part), 40) AS after
FROM starts JOIN keywords ON lower(part) = word
"""

COMMAND_LINE_CALLS_SQL = """
WITH w AS (SELECT unnest(regexp_extract_all(value, '[A-Za-z]{3,}')) AS word FROM text_lines),
t AS (SELECT count(DISTINCT word) AS words, count(*) AS total FROM w)
SELECT call, succeeded, CASE WHEN succeeded THEN words ELSE 0 END AS words, CASE WHEN succeeded THEN total ELSE 0 END AS total
FROM t, (VALUES ('arguments', true), ('environment', true), ('no_input', false), ('no_output', false),
                ('output_exists', false), ('output_is_input', false)) AS calls(call, succeeded)
"""

SPELLING_SUGGESTIONS_SQL = """
WITH words AS (
  SELECT word, count(*) AS cnt
  FROM (SELECT unnest(list_transform(regexp_extract_all(value, '[A-Za-z]{3,}'), lambda w: lower(w))) AS word FROM text_lines)
  GROUP BY word
)
SELECT a.word, a.cnt, arg_min(b.word, (-b.cnt, b.word)) AS suggestion, max(b.cnt) AS suggestion_cnt
FROM words a JOIN words b ON b.cnt >= 100 * a.cnt
WHERE abs(length(a.word) - length(b.word)) <= 1 AND damerau_levenshtein(a.word, b.word) = 1
GROUP BY a.word, a.cnt
"""
