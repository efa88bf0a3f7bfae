-- Entities whose latest real attempt failed, with the failures since the last one that did not.
WITH attempts AS (
  SELECT target, entity_id, run_id, message, ts, row_no, coalesce(lower(trim(action)) IN ('error', 'failed'), false) AS failed
  FROM outcomes WHERE trim(entity_id) <> '' AND coalesce(lower(trim(details['dry_run'])), '') <> 'true'
), runs AS (
  SELECT *, count(*) FILTER (WHERE NOT failed) OVER (PARTITION BY target, entity_id ORDER BY ts DESC, row_no DESC) AS good_after FROM attempts
)
SELECT target, entity_id, count(*), min(ts), arg_max(run_id, (ts, row_no)), first(message ORDER BY ts DESC, row_no DESC)
FROM runs WHERE good_after = 0 GROUP BY target, entity_id
