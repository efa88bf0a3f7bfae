-- Nearest-rank percentiles sorted[min(floor(n*P/100), n-1)] of timing values per series.
WITH p AS (
  SELECT name || CASE WHEN cardinality(tags) > 0 THEN '{' || array_to_string(list_transform(list_sort(map_entries(tags)), lambda e: e.key || '=' || e.value), ',') || '}' ELSE '' END AS series, value
  FROM metric_points WHERE kind = 'timing' AND lower(value::VARCHAR) NOT LIKE '%nan%'
), l AS (SELECT series, list_sort(list(value)) AS v, count(*) AS n FROM p GROUP BY series)
SELECT series,
  v[least(floor(n * 50 / 100), n - 1)::BIGINT + 1] AS p50, v[least(floor(n * 90 / 100), n - 1)::BIGINT + 1] AS p90,
  v[least(floor(n * 95 / 100), n - 1)::BIGINT + 1] AS p95, v[least(floor(n * 99 / 100), n - 1)::BIGINT + 1] AS p99
FROM l
