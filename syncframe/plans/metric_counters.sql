-- Signed counter sums per series; failed timings add 1 to <name>_errors.
WITH p AS (
  SELECT *, CASE WHEN cardinality(tags) > 0 THEN '{' || array_to_string(list_transform(list_sort(map_entries(tags)), lambda e: e.key || '=' || e.value), ',') || '}' ELSE '' END AS sfx
  FROM metric_points
)
SELECT series, sum(value) AS value FROM (
  SELECT name || sfx AS series, value FROM p WHERE kind = 'counter'
  UNION ALL SELECT name || '_errors' || sfx, 1.0 FROM p WHERE kind = 'timing' AND coalesce(failed, false)
) GROUP BY series
