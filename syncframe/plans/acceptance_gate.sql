-- Per run: success rate against the 99 percent target, with bands.
WITH g AS (
  SELECT run_id, count(*) AS total, count(*) FILTER (WHERE lower(trim(action)) IN ('error', 'failed')) AS errors
  FROM outcomes GROUP BY run_id
), r AS (SELECT run_id, 100.0 * (total - errors) / total AS success_rate FROM g)
SELECT run_id, success_rate, success_rate >= 99 AS passed,
  CASE WHEN success_rate >= 99 THEN 'pass' WHEN success_rate >= 90 THEN 'warn' ELSE 'fail' END AS band
FROM r
