-- Per run: counts per action class, rates and duration.
WITH o AS (
  SELECT run_id, ts,
    CASE WHEN lower(trim(action)) IN ('create', 'created') THEN 'created'
         WHEN lower(trim(action)) IN ('update', 'updated') THEN 'updated'
         WHEN lower(trim(action)) IN ('skip', 'skipped', 'unchanged', 'terminated_skip') THEN 'skipped'
         WHEN lower(trim(action)) IN ('error', 'failed') THEN 'errors'
         WHEN lower(trim(action)) = 'saved' THEN 'saved' END AS cls
  FROM outcomes
), g AS (
  SELECT run_id, count(*) AS total,
    count(*) FILTER (WHERE cls = 'created') AS created, count(*) FILTER (WHERE cls = 'updated') AS updated,
    count(*) FILTER (WHERE cls = 'skipped') AS skipped, count(*) FILTER (WHERE cls = 'errors') AS errors,
    count(*) FILTER (WHERE cls = 'saved') AS saved,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
  FROM o GROUP BY run_id
)
SELECT run_id, total, created, updated, skipped, errors, saved,
  100.0 * (total - errors) / total AS success_rate, (created + updated + skipped) / total AS processed_rate, duration_seconds
FROM g
