-- Employment rows changed in the 30 days before 2025-12-31 UTC, unreadable change times kept.
WITH c AS (
  SELECT row_no, trim(date_time_changed) AS s FROM employment
), t AS (
  SELECT row_no,
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(s || 'T00:00:00Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
           THEN try_cast(CASE WHEN regexp_matches(s, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN s ELSE s || 'Z' END AS TIMESTAMPTZ) END AS changed_at
  FROM c
)
SELECT row_no, changed_at FROM t
WHERE changed_at IS NULL OR changed_at >= TIMESTAMPTZ '2025-12-31 00:00:00+00' - INTERVAL 30 DAY
