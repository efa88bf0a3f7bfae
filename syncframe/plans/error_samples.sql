-- First 10 error outcomes of each run with the run's error count.
WITH e AS (
  SELECT run_id, ts, row_no, message,
    row_number() OVER (PARTITION BY run_id ORDER BY ts, row_no) AS rank,
    count(*) OVER (PARTITION BY run_id) AS error_count
  FROM outcomes WHERE lower(trim(action)) IN ('error', 'failed')
)
SELECT run_id, rank, row_no, message, error_count FROM e WHERE rank <= 10
