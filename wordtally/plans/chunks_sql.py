"""Reference SQL (DuckDB dialect) for the chunk-count merges, used by the tests as expected results."""

SUM_CHUNK_COUNTS_SQL = r"""
SELECT word, sum(cnt)::BIGINT AS cnt FROM chunk_counts WHERE cnt IS NOT NULL GROUP BY word
"""

LATEST_PREFIX = r"""
WITH rows AS (SELECT DISTINCT chunk_id, batch_id, word, cnt FROM chunk_counts),
latest AS (SELECT chunk_id, max(batch_id) AS batch_id FROM rows GROUP BY chunk_id),
current AS (
  SELECT r.* FROM rows r JOIN latest l ON r.chunk_id = l.chunk_id AND r.batch_id = l.batch_id
  WHERE r.cnt IS NOT NULL)
"""

MERGE_CHUNK_COUNTS_SQL = LATEST_PREFIX + "SELECT word, sum(cnt)::BIGINT AS cnt FROM current GROUP BY word"

UPSERT_CHUNK_COUNTS_SQL = LATEST_PREFIX + "SELECT chunk_id, word, cnt, batch_id FROM current"

DELIVERY_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT chunk_id, batch_id, word, cnt FROM chunk_counts),
d AS (SELECT chunk_id, batch_id, lag(batch_id) OVER (PARTITION BY chunk_id ORDER BY batch_id) AS prev_batch_id
      FROM (SELECT DISTINCT chunk_id, batch_id FROM r)),
newer AS (SELECT d.*, word, cnt FROM d JOIN r USING (chunk_id, batch_id) WHERE prev_batch_id IS NOT NULL AND cnt IS NOT NULL),
older AS (SELECT d.*, word, cnt FROM d JOIN r ON d.chunk_id = r.chunk_id AND d.prev_batch_id = r.batch_id WHERE cnt IS NOT NULL),
both_sides AS (SELECT chunk_id, batch_id, word, newer.cnt AS n, older.cnt AS o
               FROM newer FULL JOIN older USING (chunk_id, batch_id, word))
SELECT d.chunk_id, d.batch_id, d.prev_batch_id,
       count(*) FILTER (n IS NOT NULL AND o IS NULL) AS n_added, count(*) FILTER (n IS NULL AND o IS NOT NULL) AS n_removed,
       count(*) FILTER (n <> o) AS n_changed, coalesce(sum(coalesce(n, 0) - coalesce(o, 0)), 0)::BIGINT AS cnt_delta
FROM d LEFT JOIN both_sides b ON d.chunk_id = b.chunk_id AND d.batch_id = b.batch_id
WHERE d.prev_batch_id IS NOT NULL GROUP BY ALL
"""
