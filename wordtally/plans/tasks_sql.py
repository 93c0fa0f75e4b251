"""Reference SQL (DuckDB dialect) for the task reports, used by the tests as expected results."""

TASKS_PREFIX = r"""
WITH attempts AS (SELECT DISTINCT * FROM task_attempts),
ok AS (SELECT * FROM attempts WHERE status = 'SUCCEEDED'),
phase_sums AS (
  SELECT run_id,
         sum(CASE WHEN phase = 'map' THEN coalesce(run_ms, 0) ELSE 0 END)::BIGINT AS map_ms,
         sum(CASE WHEN phase = 'reduce' THEN coalesce(run_ms, 0) ELSE 0 END)::BIGINT AS reduce_ms,
         (max(finish_ms) - min(launch_ms))::BIGINT AS span_ms
  FROM ok GROUP BY run_id)
"""

PHASE_TIMES_SQL = TASKS_PREFIX + "SELECT run_id, map_ms, reduce_ms, span_ms FROM phase_sums"

STRAGGLER_TASKS_SQL = TASKS_PREFIX + r"""
, timed AS (SELECT * FROM ok WHERE run_ms IS NOT NULL),
med AS (
  SELECT run_id, phase, median(run_ms::DOUBLE) AS median_ms, count(*) AS n
  FROM timed GROUP BY run_id, phase)
SELECT t.attempt_id, t.run_id, t.phase, t.task_index, t.run_ms, m.median_ms,
       t.run_ms / m.median_ms AS ratio
FROM timed t JOIN med m ON t.run_id = m.run_id AND t.phase = m.phase
WHERE m.n >= 3 AND t.run_ms > 2 * m.median_ms
"""

TASK_RETRIES_SQL = TASKS_PREFIX + r"""
, per_task AS (
  SELECT run_id, phase, task_index, count(*) AS attempts,
         count(*) FILTER (WHERE status = 'FAILED') AS failed,
         count(*) FILTER (WHERE status = 'KILLED') AS killed
  FROM attempts GROUP BY run_id, phase, task_index)
SELECT run_id, count(*)::BIGINT AS n_tasks, sum(attempts)::BIGINT AS n_attempts,
       sum(failed)::BIGINT AS n_failed, sum(killed)::BIGINT AS n_killed,
       count(*) FILTER (WHERE attempts > 1)::BIGINT AS n_retried
FROM per_task GROUP BY run_id
"""

HOST_LOAD_SQL = TASKS_PREFIX + r"""
SELECT host, (DATE '1970-01-01' + (launch_ms // 86400000)::INTEGER) AS day,
       count(*)::BIGINT AS n_attempts, coalesce(sum(run_ms), 0)::BIGINT AS busy_ms
FROM attempts GROUP BY 1, 2
"""

TASK_CONCURRENCY_SQL = TASKS_PREFIX + r"""
, ev AS (
  SELECT run_id, launch_ms AS t, 1 AS d FROM attempts WHERE finish_ms IS NOT NULL
  UNION ALL
  SELECT run_id, finish_ms AS t, -1 AS d FROM attempts WHERE finish_ms IS NOT NULL),
at_t AS (SELECT run_id, t, sum(d) AS delta FROM ev GROUP BY run_id, t),
running AS (
  SELECT run_id, t, sum(delta) OVER (PARTITION BY run_id ORDER BY t) AS n FROM at_t)
SELECT run_id, max(n)::INTEGER AS peak_running, arg_min(t, (-n, t))::BIGINT AS peak_at_ms
FROM running GROUP BY run_id
"""

COUNTER_TASK_CHECK_SQL = TASKS_PREFIX + r"""
, counters AS (SELECT DISTINCT * FROM run_counters),
pc AS (
  SELECT run_id,
         max(value) FILTER (WHERE counter_group = 'MAP_PHASE' AND counter_name = 'Time') AS counter_map_ms,
         max(value) FILTER (WHERE counter_group = 'REDUCE_PHASE' AND counter_name = 'Time') AS counter_reduce_ms
  FROM counters GROUP BY run_id)
SELECT pc.run_id, pc.counter_map_ms, coalesce(s.map_ms, 0)::BIGINT AS task_map_ms,
       pc.counter_reduce_ms, coalesce(s.reduce_ms, 0)::BIGINT AS task_reduce_ms,
       pc.counter_map_ms = coalesce(s.map_ms, 0)
         AND (pc.counter_reduce_ms IS NULL OR pc.counter_reduce_ms = coalesce(s.reduce_ms, 0)) AS matches
FROM pc LEFT JOIN phase_sums s ON pc.run_id = s.run_id
WHERE pc.counter_map_ms IS NOT NULL
"""

LATE_TASK_REPORTS_SQL = TASKS_PREFIX + r"""
, runs AS (SELECT DISTINCT run_id, finish_time FROM job_runs)
SELECT a.attempt_id, a.run_id, (epoch_us(a.reported_time) - epoch_us(r.finish_time)) // 1000 AS delay_ms
FROM attempts a JOIN runs r ON a.run_id = r.run_id
WHERE epoch_us(a.reported_time) - epoch_us(r.finish_time) > 3600000000
"""

HOT_WORD_SKEW_SQL = """
WITH attempts AS (SELECT DISTINCT attempt_id, run_id, phase, task_index, status, input_records FROM task_attempts),
inputs AS (
  SELECT run_id, task_index, max(input_records) AS n FROM attempts
  WHERE phase = 'reduce' AND status = 'SUCCEEDED' AND input_records IS NOT NULL GROUP BY ALL)
SELECT run_id, count(*) AS n_tasks, first(task_index ORDER BY n DESC, task_index) AS hot_task,
       max(n) AS max_records, median(n)::DOUBLE AS median_records, max(n) / nullif(median(n), 0)::DOUBLE AS skew
FROM inputs GROUP BY run_id
"""

RUN_TIME_BREAKDOWN_SQL = TASKS_PREFIX + """
, timed AS (SELECT * FROM ok WHERE finish_ms IS NOT NULL),
runs AS (
  SELECT DISTINCT run_id, epoch_us(submit_time) // 1000 AS s, epoch_us(finish_time) // 1000 AS f
  FROM job_runs WHERE status = 'SUCCEEDED'),
m AS (SELECT run_id, min(launch_ms) AS a, max(finish_ms) AS b FROM timed WHERE phase = 'map' GROUP BY run_id),
r AS (SELECT run_id, min(launch_ms) AS a, max(finish_ms) AS b FROM timed WHERE phase = 'reduce' GROUP BY run_id)
SELECT run_id, m.a - s AS start_ms, m.b - m.a AS map_ms, r.a - m.b AS handover_ms, r.b - r.a AS reduce_ms,
       f - r.b AS end_ms
FROM runs JOIN m USING (run_id) JOIN r USING (run_id)
"""

COMBINER_IO_SAVINGS_SQL = TASKS_PREFIX + """
, runs AS (
  SELECT DISTINCT run_id, deploy, variant <> 'number' AS combiner, input_bytes
  FROM job_runs WHERE status = 'SUCCEEDED' AND variant <> 'compress'),
io AS (
  SELECT a.run_id, sum(s.spilled_bytes) AS spilled,
         sum(a.shuffle_bytes) FILTER (WHERE a.phase = 'reduce') AS shuffled
  FROM ok a LEFT JOIN (SELECT DISTINCT * FROM task_spills) s USING (attempt_id) GROUP BY a.run_id),
sums AS (
  SELECT deploy, combiner, count(*) AS n_runs, sum(input_bytes)::BIGINT AS input_bytes,
         coalesce(sum(spilled), 0)::BIGINT AS spilled_bytes, coalesce(sum(shuffled), 0)::BIGINT AS shuffle_bytes
  FROM runs LEFT JOIN io USING (run_id) GROUP BY deploy, combiner)
SELECT *, spilled_bytes / nullif(input_bytes, 0) AS spill_per_byte, shuffle_bytes / nullif(input_bytes, 0) AS shuffle_per_byte
FROM sums
"""

JOB_HISTORY_AUDIT_SQL = TASKS_PREFIX + """
, runs AS (SELECT DISTINCT * FROM job_runs),
counters AS (SELECT DISTINCT * FROM run_counters),
tasks AS (
  SELECT run_id, 'map' AS phase, unnest(range(coalesce(launched_maps, 0))) AS task_index FROM runs WHERE status = 'SUCCEEDED'
  UNION ALL
  SELECT run_id, 'reduce', unnest(range(coalesce(launched_reduces, 0))) FROM runs WHERE status = 'SUCCEEDED')
SELECT run_id, 'unknown_run' AS issue, count(*) AS n
FROM (SELECT run_id FROM attempts UNION ALL SELECT run_id FROM counters)
WHERE run_id NOT IN (SELECT run_id FROM runs) GROUP BY run_id
UNION ALL
SELECT run_id, 'missing_task', count(*) FROM tasks ANTI JOIN ok USING (run_id, phase, task_index) GROUP BY run_id
UNION ALL
SELECT run_id, 'missing_counters', 1 FROM runs ANTI JOIN counters USING (run_id) WHERE launched_maps IS NOT NULL
UNION ALL
SELECT run_id, 'launch_mismatch', count(*)
FROM runs JOIN counters USING (run_id)
WHERE counter_group = 'JobCounter'
  AND (counter_name = 'TOTAL_LAUNCHED_MAPS' AND value IS DISTINCT FROM launched_maps
       OR counter_name = 'TOTAL_LAUNCHED_REDUCES' AND value IS DISTINCT FROM launched_reduces)
GROUP BY run_id
"""
