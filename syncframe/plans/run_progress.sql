-- Running saved, skipped and error counts every 100 outcomes of a run and at its end.
WITH o AS (
  SELECT run_id, ts, row_no,
    CASE WHEN lower(trim(action)) IN ('create', 'created', 'update', 'updated', 'saved') THEN 1 ELSE 0 END AS sv,
    CASE WHEN lower(trim(action)) IN ('skip', 'skipped', 'unchanged', 'terminated_skip') THEN 1 ELSE 0 END AS sk,
    CASE WHEN lower(trim(action)) IN ('error', 'failed') THEN 1 ELSE 0 END AS er
  FROM outcomes
), r AS (
  SELECT run_id,
    row_number() OVER w AS position,
    sum(sv) OVER w AS saved, sum(sk) OVER w AS skipped, sum(er) OVER w AS errors,
    count(*) OVER (PARTITION BY run_id) AS total
  FROM o WINDOW w AS (PARTITION BY run_id ORDER BY ts, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, position, saved, skipped, errors, 100.0 * position / total AS percent FROM r
WHERE position % 100 = 0 OR position = total
