-- Outcome counts and success rate per run and UTC day of ts, every row counted however late.
WITH c AS (
  SELECT run_id, ts::DATE AS day, lower(nullif(trim(action), '')) AS a FROM outcomes
), k AS (
  SELECT run_id, day, count(*) AS total,
    count(*) FILTER (WHERE a IN ('create', 'created')) AS created,
    count(*) FILTER (WHERE a IN ('update', 'updated')) AS updated,
    count(*) FILTER (WHERE a IN ('skip', 'skipped', 'unchanged', 'terminated_skip')) AS skipped,
    count(*) FILTER (WHERE a IN ('error', 'failed')) AS errors
  FROM c GROUP BY run_id, day
)
SELECT run_id, day, total, created, updated, skipped, errors, 100.0 * (total - errors) / total AS success_rate FROM k
