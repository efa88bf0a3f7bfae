-- Employment keys surviving total, active and eligible stages.
WITH e AS (
  SELECT * FROM employment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), f AS (
  SELECT (CASE WHEN trim(coalesce(termination_date, '')) <> '' THEN 'T'
               WHEN upper(trim(employee_status_code)) IN ('A', 'T', 'L', 'R') THEN upper(trim(employee_status_code))
               ELSE 'A' END) = 'A' AS active,
         coalesce(upper(trim(employee_type_code)) IN ('FTC', 'HRC'), false)
         OR (coalesce(upper(trim(employee_type_code)) = 'PRD', false)
             AND (full_or_part_time IS NULL OR lower(trim(full_or_part_time)) IN ('full time', 'fulltime', 'full', 'ft', 'f', ''))) AS elig
  FROM e
)
SELECT 'total' AS stage, 1 AS stage_order, count(*) AS survivors FROM f
UNION ALL SELECT 'active', 2, count(*) FILTER (WHERE active) FROM f
UNION ALL SELECT 'eligible', 3, count(*) FILTER (WHERE active AND elig) FROM f
