-- Non-cumulative timing histogram per series with every bucket reported and le_inf as the total.
WITH p AS (
  SELECT name || CASE WHEN cardinality(tags) > 0 THEN '{' || array_to_string(list_transform(list_sort(map_entries(tags)), lambda e: e.key || '=' || e.value), ',') || '}' ELSE '' END AS series, value
  FROM metric_points WHERE kind = 'timing' AND lower(value::VARCHAR) NOT LIKE '%nan%'
), b AS (
  SELECT series, CASE WHEN value <= 0.01 THEN 'le_0.01' WHEN value <= 0.05 THEN 'le_0.05' WHEN value <= 0.1 THEN 'le_0.1'
    WHEN value <= 0.25 THEN 'le_0.25' WHEN value <= 0.5 THEN 'le_0.5' WHEN value <= 1 THEN 'le_1' WHEN value <= 2.5 THEN 'le_2.5'
    WHEN value <= 5 THEN 'le_5' WHEN value <= 10 THEN 'le_10' END AS bucket FROM p
), s AS (SELECT DISTINCT series FROM p),
grid AS (SELECT series, unnest(['le_0.01','le_0.05','le_0.1','le_0.25','le_0.5','le_1','le_2.5','le_5','le_10','le_inf']) AS bucket FROM s)
SELECT g.series, g.bucket,
  CASE WHEN g.bucket = 'le_inf' THEN (SELECT count(*) FROM p WHERE p.series = g.series)
       ELSE (SELECT count(*) FROM b WHERE b.series = g.series AND b.bucket = g.bucket) END AS count
FROM grid g
