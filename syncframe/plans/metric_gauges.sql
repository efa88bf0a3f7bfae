-- Current gauge value: last set value plus later increments minus later decrements.
WITH g AS (
  SELECT name || CASE WHEN cardinality(tags) > 0 THEN '{' || array_to_string(list_transform(list_sort(map_entries(tags)), lambda e: e.key || '=' || e.value), ',') || '}' ELSE '' END AS series,
    kind, value, ts, row_no
  FROM metric_points WHERE kind IN ('gauge_set', 'gauge_inc', 'gauge_dec')
), l AS (
  SELECT series, ts AS lts, row_no AS lrow, value AS set_value FROM g WHERE kind = 'gauge_set'
  QUALIFY row_number() OVER (PARTITION BY series ORDER BY ts DESC, row_no DESC) = 1
)
SELECT s.series, coalesce(max(l.set_value), 0.0) + coalesce(sum(CASE
    WHEN l.series IS NOT NULL AND (g.ts < l.lts OR (g.ts = l.lts AND g.row_no <= l.lrow)) THEN NULL
    WHEN g.kind = 'gauge_inc' THEN g.value WHEN g.kind = 'gauge_dec' THEN -g.value END), 0.0) AS value
FROM (SELECT DISTINCT series FROM g) s JOIN g ON g.series = s.series LEFT JOIN l ON l.series = s.series
GROUP BY s.series
