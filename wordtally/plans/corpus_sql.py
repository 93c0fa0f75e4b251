"""Reference SQL (DuckDB dialect) for the corpus queries, used by the tests as expected results.

Each statement reads the stored tables as views of the same names and
states what the matching function of :mod:`wordtally.plans.corpus` returns.
They share one prefix that de-duplicates lines by ``line_id`` and applies
the line and token rules.
"""

CORPUS_PREFIX = r"""
WITH src AS (
  SELECT DISTINCT line_id, file_id, line, event_time, ingest_time FROM corpus_lines),
split AS (
  SELECT line_id, file_id, event_time, ingest_time,
         regexp_split_to_array(regexp_replace(line, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS a
  FROM src WHERE line IS NOT NULL AND line <> ''),
lines AS (
  SELECT line_id, file_id, event_time, ingest_time,
         generate_subscripts(a, 1)::INTEGER AS line_no, unnest(a) AS line
  FROM split),
arrays AS (
  SELECT line_id, file_id, event_time, ingest_time, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM lines),
tokens AS (
  SELECT line_id, file_id, event_time, ingest_time, line_no,
         generate_subscripts(toks, 1)::INTEGER AS pos, unnest(toks) AS word
  FROM arrays),
counts AS (SELECT word, count(*)::BIGINT AS cnt FROM tokens GROUP BY word),
with_source AS (
  SELECT t.*, f.source FROM tokens t LEFT JOIN corpus_files f ON t.file_id = f.file_id),
partials AS (SELECT source, word, count(*)::BIGINT AS cnt FROM with_source GROUP BY source, word),
hashed AS (
  SELECT word, cnt,
         list_reduce(
           list_transform(regexp_extract_all(hex(encode(word)), '..'),
                          lambda b: xor(('0x' || b)::BIGINT, 128) - 128),
           lambda h, b: (h * 31 + b) & 2147483647, 1::BIGINT) AS h
  FROM counts)
"""

WORD_TOTALS_SQL = CORPUS_PREFIX + "SELECT word, cnt FROM counts"

SPLIT_LINES_SQL = CORPUS_PREFIX + "SELECT line_id, line_no, line FROM lines"

TOKENIZE_LINES_SQL = CORPUS_PREFIX + (
    "SELECT line_id, line_no, toks AS tokens, len(toks)::INTEGER AS n_tokens FROM arrays"
)

EMIT_PAIRS_SQL = CORPUS_PREFIX + "SELECT line_id, line_no, pos, word, 1::BIGINT AS cnt FROM tokens"

PARTIAL_COUNTS_SQL = CORPUS_PREFIX + "SELECT source, word, cnt FROM partials"

WORD_COUNT_BY_FILE_SQL = CORPUS_PREFIX + (
    "SELECT file_id, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY file_id, word"
)

WORD_COUNT_BY_DAY_SQL = CORPUS_PREFIX + (
    "SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, word, count(*)::BIGINT AS cnt "
    "FROM tokens GROUP BY 1, 2"
)

RECORD_COUNTS_SQL = CORPUS_PREFIX + (
    "SELECT (SELECT count(*) FROM lines)::BIGINT AS n_lines, "
    "(SELECT count(*) FROM tokens)::BIGINT AS n_tokens, "
    "(SELECT count(*) FROM counts)::BIGINT AS n_words"
)

COMBINE_GAIN_SQL = CORPUS_PREFIX + (
    "SELECT source, sum(cnt)::BIGINT AS rows_in, count(*)::BIGINT AS rows_out, "
    "sum(cnt * (octet_length(encode(word)) + 4))::BIGINT AS bytes_in, "
    "sum(octet_length(encode(word)) + 4)::BIGINT AS bytes_out FROM partials GROUP BY source"
)

HOT_WORD_SHARE_SQL = CORPUS_PREFIX + r"""
, ranked AS (
  SELECT source, word, cnt, sum(cnt) OVER (PARTITION BY source) AS n_tokens,
         row_number() OVER (PARTITION BY source ORDER BY cnt DESC, encode(word)) AS r
  FROM partials)
SELECT source, word AS top_word, cnt AS top_cnt, n_tokens::BIGINT AS n_tokens,
       cnt / n_tokens AS share
FROM ranked WHERE r = 1
"""

ASSIGN_SHARDS_SQL = CORPUS_PREFIX + "SELECT word, cnt, (h % 4)::INTEGER AS shard FROM hashed"

SORT_SHARDS_SQL = CORPUS_PREFIX + (
    "SELECT (h % 4)::INTEGER AS shard, "
    "row_number() OVER (PARTITION BY h % 4 ORDER BY encode(word))::BIGINT AS pos, word, cnt "
    "FROM hashed"
)

SHARD_LOAD_SQL = CORPUS_PREFIX + (
    "SELECT (h % 4)::INTEGER AS shard, count(*)::BIGINT AS n_words, sum(cnt)::BIGINT AS n_tokens "
    "FROM hashed GROUP BY 1"
)

WORD_COUNT_PARALLEL_SQL = CORPUS_PREFIX + "SELECT word, cnt, (h % 10)::INTEGER AS shard FROM hashed"

TOP_WORDS_SQL = CORPUS_PREFIX + (
    "SELECT rank, word, cnt FROM ("
    "SELECT row_number() OVER (ORDER BY cnt DESC, encode(word))::INTEGER AS rank, word, cnt "
    "FROM counts) WHERE rank <= 100"
)

WRITE_COUNTS_TEXT_SQL = CORPUS_PREFIX + (
    "SELECT row_number() OVER (ORDER BY encode(word))::BIGINT AS pos, "
    "word || chr(9) || cnt::VARCHAR AS line FROM counts"
)

VOCABULARY_GROWTH_SQL = CORPUS_PREFIX + r"""
, first_seen AS (
  SELECT word, min(CAST(timezone('UTC', ingest_time) AS DATE)) AS day FROM tokens GROUP BY word),
days AS (SELECT DISTINCT CAST(timezone('UTC', ingest_time) AS DATE) AS day FROM src),
per_day AS (
  SELECT d.day, count(f.word)::BIGINT AS new_words
  FROM days d LEFT JOIN first_seen f ON d.day = f.day GROUP BY d.day)
SELECT day, new_words, (sum(new_words) OVER (ORDER BY day))::BIGINT AS cum_words FROM per_day
"""

WINDOWED_WORD_COUNT_SQL = CORPUS_PREFIX + r"""
SELECT time_bucket(INTERVAL 1 hour, timezone('UTC', event_time)) AS window_start, word,
       count(*)::BIGINT AS cnt
FROM tokens
WHERE epoch_us(ingest_time) - epoch_us(event_time) <= 21600000000::BIGINT
GROUP BY 1, 2
"""

INGEST_LINES_SQL = r"""
WITH src AS (
  SELECT DISTINCT line_id, file_id, line, event_time, ingest_time FROM corpus_lines)
SELECT s.line_id, s.file_id, f.source, s.line, s.event_time, s.ingest_time,
       CASE WHEN s.line IS NULL THEN 'null_line'
            WHEN f.file_id IS NULL THEN 'unknown_file' END AS reason
FROM src s LEFT JOIN corpus_files f ON s.file_id = f.file_id
"""

WORD_PAIRS_SQL = CORPUS_PREFIX + (
    "SELECT a.word AS first_word, b.word AS second_word, count(*) AS cnt FROM tokens a JOIN tokens b "
    "ON a.line_id = b.line_id AND a.line_no = b.line_no AND b.pos = a.pos + 1 GROUP BY ALL"
)

SOURCE_KEYWORDS_SQL = CORPUS_PREFIX + """
, sums AS (SELECT source, sum(cnt) AS n FROM partials GROUP BY source),
ab AS (
  SELECT p.source, p.word, p.cnt, p.cnt::DOUBLE AS a, (c.cnt - p.cnt)::DOUBLE AS b, s.n::DOUBLE AS n,
         ((SELECT sum(n) FROM sums) - s.n)::DOUBLE AS m
  FROM partials p JOIN counts c ON p.word = c.word JOIN sums s ON p.source IS NOT DISTINCT FROM s.source),
scored AS (
  SELECT source, word, cnt,
         2 * (a * ln(a / (n * ((a + b) / (n + m))))
              + CASE WHEN b > 0 THEN b * ln(b / (m * ((a + b) / (n + m)))) ELSE 0 END) AS score
  FROM ab WHERE a * m > b * n)
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY score DESC, word))::INTEGER AS rank, word, cnt, score
FROM scored QUALIFY rank <= 20
"""
