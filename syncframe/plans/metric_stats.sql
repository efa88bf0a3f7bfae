-- Summary statistics of timing and observed values per series.
WITH p AS (
  SELECT name || CASE WHEN cardinality(tags) > 0 THEN '{' || array_to_string(list_transform(list_sort(map_entries(tags)), lambda e: e.key || '=' || e.value), ',') || '}' ELSE '' END AS series, value
  FROM metric_points WHERE kind IN ('timing', 'observe') AND lower(value::VARCHAR) NOT LIKE '%nan%'
)
SELECT series, count(*) AS count, sum(value) AS sum, round_even(avg(value), 6) AS mean, round_even(median(value), 6) AS median,
  round_even(min(value), 6) AS min, round_even(max(value), 6) AS max,
  round_even(CASE WHEN count(*) >= 2 THEN stddev_samp(value) ELSE 0.0 END, 6) AS stddev
FROM p GROUP BY series
