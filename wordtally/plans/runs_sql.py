"""Reference SQL (DuckDB dialect) for the run and counter reports, used by the tests as expected results."""

RUNS_PREFIX = r"""
WITH runs AS (
  SELECT DISTINCT * FROM job_runs),
timed AS (
  SELECT *, (epoch_us(finish_time) - epoch_us(submit_time)) // 1000 AS elapsed_ms FROM runs),
bench AS (
  SELECT * FROM timed WHERE status = 'SUCCEEDED' AND input_path = 'input/bulk.train'),
counters AS (SELECT DISTINCT * FROM run_counters),
fields AS (
  SELECT *, CASE WHEN trim(args, E' \t\n\r\f\x0B') = '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(trim(args, E' \t\n\r\f\x0B'), '\s+') END AS f
  FROM timed),
sweep AS (
  SELECT *, TRY_CAST(f[3] AS INTEGER) AS maps, TRY_CAST(f[4] AS INTEGER) AS reduces
  FROM fields
  WHERE variant = 'number' AND status = 'SUCCEEDED' AND input_path = 'input/bulk.train'
    AND wall_ms IS NOT NULL AND len(f) = 4
    AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND TRY_CAST(f[3] AS INTEGER) >= 1 AND TRY_CAST(f[4] AS INTEGER) >= 1),
cells AS (
  SELECT deploy, maps, reduces, count(*)::BIGINT AS n_runs, avg(wall_ms::DOUBLE) AS avg_wall_ms
  FROM sweep GROUP BY deploy, maps, reduces)
"""

RUN_SUMMARY_SQL = RUNS_PREFIX + r"""
SELECT run_id, variant, deploy, status, launched_maps, launched_reduces, input_bytes, elapsed_ms,
       wall_ms,
       CASE WHEN status = 'SUCCEEDED' AND elapsed_ms <> 0
            THEN input_bytes / 1e6 / (elapsed_ms / 1000.0) END AS mb_per_s
FROM timed
"""

COUNTER_PIVOT_SQL = RUNS_PREFIX + r"""
SELECT run_id,
  max(value) FILTER (WHERE counter_group = 'TaskCounter' AND counter_name = 'MAP_INPUT_RECORDS') AS map_input_records,
  max(value) FILTER (WHERE counter_group = 'TaskCounter' AND counter_name = 'MAP_OUTPUT_RECORDS') AS map_output_records,
  max(value) FILTER (WHERE counter_group = 'TaskCounter' AND counter_name = 'COMBINE_INPUT_RECORDS') AS combine_input_records,
  max(value) FILTER (WHERE counter_group = 'TaskCounter' AND counter_name = 'COMBINE_OUTPUT_RECORDS') AS combine_output_records,
  max(value) FILTER (WHERE counter_group = 'TaskCounter' AND counter_name = 'REDUCE_SHUFFLE_BYTES') AS reduce_shuffle_bytes,
  max(value) FILTER (WHERE counter_group = 'TaskCounter' AND counter_name = 'REDUCE_OUTPUT_RECORDS') AS reduce_output_records,
  max(value) FILTER (WHERE counter_group = 'TaskCounter' AND counter_name = 'SPILLED_RECORDS') AS spilled_records,
  max(value) FILTER (WHERE counter_group = 'FileSystemCounter' AND counter_name = 'HDFS_BYTES_READ') AS hdfs_bytes_read,
  max(value) FILTER (WHERE counter_group = 'MAP_PHASE' AND counter_name = 'Time') AS map_phase_ms,
  max(value) FILTER (WHERE counter_group = 'REDUCE_PHASE' AND counter_name = 'Time') AS reduce_phase_ms
FROM counters GROUP BY run_id
"""

SHUFFLE_VOLUME_COMPARISON_SQL = RUNS_PREFIX + r"""
, per_cell AS (
  SELECT b.deploy, b.variant, count(*)::BIGINT AS n_runs, avg(c.value::DOUBLE) AS avg_shuffle_bytes
  FROM bench b JOIN counters c ON b.run_id = c.run_id
  WHERE c.counter_group = 'TaskCounter' AND c.counter_name = 'REDUCE_SHUFFLE_BYTES'
  GROUP BY b.deploy, b.variant)
SELECT deploy, variant, n_runs, avg_shuffle_bytes,
       avg_shuffle_bytes / max(CASE WHEN variant = 'base' THEN avg_shuffle_bytes END)
                           OVER (PARTITION BY deploy) AS ratio_to_base
FROM per_cell
"""

VARIANT_COMPARISON_SQL = RUNS_PREFIX + r"""
, per_cell AS (
  SELECT deploy, variant, count(*)::BIGINT AS n_runs, avg(elapsed_ms / 1000.0) AS avg_elapsed_s
  FROM bench GROUP BY deploy, variant)
SELECT deploy, variant, n_runs, avg_elapsed_s,
       avg_elapsed_s / max(CASE WHEN variant = 'base' THEN avg_elapsed_s END)
                       OVER (PARTITION BY deploy) AS ratio_to_base
FROM per_cell
"""

CLUSTER_SPEEDUP_SQL = RUNS_PREFIX + r"""
, per_variant AS (
  SELECT variant,
         avg(CASE WHEN deploy = 'single' THEN elapsed_ms / 1000.0 END) AS single_avg_s,
         avg(CASE WHEN deploy = 'cluster' THEN elapsed_ms / 1000.0 END) AS cluster_avg_s
  FROM bench GROUP BY variant)
SELECT variant, single_avg_s, cluster_avg_s, cluster_avg_s / single_avg_s AS ratio FROM per_variant
"""

SWEEP_GRID_SQL = RUNS_PREFIX + r"""
SELECT deploy, maps, reduces, n_runs, avg_wall_ms, 1000.0 / avg_wall_ms AS inv_time FROM cells
"""

BEST_TASK_COUNTS_SQL = RUNS_PREFIX + r"""
SELECT deploy, maps, reduces, n_runs, avg_wall_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY deploy ORDER BY avg_wall_ms, maps, reduces) AS r
  FROM cells) WHERE r = 1
"""

VALIDATE_RUNS_SQL = RUNS_PREFIX + r"""
, checked AS (
  SELECT run_id, variant, f,
         regexp_full_match(coalesce(f[3], ''), '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) <= 2147483647
           AND regexp_full_match(coalesce(f[4], ''), '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) <= 2147483647 AS ints
  FROM fields),
reasons AS (
  SELECT run_id, variant, f,
         CASE WHEN variant = 'number' AND len(f) <> 4 THEN 'field_count'
              WHEN variant <> 'number' AND len(f) <> 2 THEN 'field_count'
              WHEN variant = 'number' AND NOT ints THEN 'not_integer'
              WHEN variant = 'number' AND (f[3]::BIGINT < 1 OR f[4]::BIGINT < 1) THEN 'not_positive'
         END AS reason
  FROM checked)
SELECT run_id, variant, reason IS NULL AS valid,
       CASE WHEN reason IS NULL AND variant = 'number' THEN f[3]::INTEGER END AS maps,
       CASE WHEN reason IS NULL AND variant = 'number' THEN f[4]::INTEGER END AS reduces,
       reason
FROM reasons
"""

RERUN_OUTCOME_SQL = RUNS_PREFIX + r"""
SELECT output_path, count(*)::BIGINT AS n_submissions, min(submit_time) AS first_submit,
       arg_max(run_id, (submit_time, run_id)) AS last_run_id,
       arg_max(status, (submit_time, run_id)) AS last_status,
       count(*) > 1 AND arg_max(status, (submit_time, run_id)) = 'SUCCEEDED' AS recovered
FROM runs GROUP BY output_path
"""

COMBINER_REDUCTION_SQL = RUNS_PREFIX + r"""
, per_run AS (
  SELECT run_id,
    max(value) FILTER (WHERE counter_group = 'TaskCounter' AND counter_name = 'COMBINE_INPUT_RECORDS') AS combine_in,
    max(value) FILTER (WHERE counter_group = 'TaskCounter' AND counter_name = 'COMBINE_OUTPUT_RECORDS') AS combine_out
  FROM counters GROUP BY run_id)
SELECT run_id, combine_in, combine_out, 1 - combine_out / combine_in AS reduction
FROM per_run WHERE combine_in > 0 AND combine_out IS NOT NULL
"""

FACTOR_EFFECTS_SQL = """
WITH cells AS (
  SELECT deploy, input_path, maps, reduces, combiner, shuffle_codec, output_codec,
         avg(elapsed_ms) AS t, avg(shuffle_bytes) AS s
  FROM (SELECT DISTINCT * FROM setting_trials)
  WHERE status = 'SUCCEEDED' AND elapsed_ms > 0 AND shuffle_bytes > 0 AND shuffle_codec IS NOT NULL
    AND output_codec IS NOT NULL AND output_bytes IS NOT NULL
  GROUP BY ALL),
pairs AS (
  SELECT a.deploy, 'combiner' AS factor, 'true' AS level, a.t / b.t AS t, a.s / b.s AS s
  FROM cells a JOIN cells b USING (deploy, input_path, maps, reduces, shuffle_codec, output_codec)
  WHERE a.combiner AND NOT b.combiner
  UNION ALL
  SELECT a.deploy, 'shuffle_codec', a.shuffle_codec, a.t / b.t, a.s / b.s
  FROM cells a JOIN cells b USING (deploy, input_path, maps, reduces, combiner, output_codec)
  WHERE a.shuffle_codec <> 'none' AND b.shuffle_codec = 'none'
  UNION ALL
  SELECT a.deploy, 'output_codec', a.output_codec, a.t / b.t, a.s / b.s
  FROM cells a JOIN cells b USING (deploy, input_path, maps, reduces, combiner, shuffle_codec)
  WHERE a.output_codec <> 'none' AND b.output_codec = 'none')
SELECT deploy, factor, level, count(*) AS n_pairs, exp(avg(ln(t))) AS time_ratio, exp(avg(ln(s))) AS shuffle_ratio
FROM pairs GROUP BY deploy, factor, level
"""
