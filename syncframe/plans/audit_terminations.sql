-- Termination audit: one row per check of every employee whose mileage status is Terminated.
WITH e AS (
  SELECT *, upper(trim(employee_status_code)) AS code,
         coalesce(nullif(trim(date_of_termination), ''), nullif(trim(termination_date), '')) AS ended
  FROM employment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), t AS (
  SELECT client_employee_id1, end_date,
         (list_filter(custom_variables, lambda v: v.name = 'Derived Status'))[1].value AS t_status
  FROM driver_target QUALIFY row_number() OVER (PARTITION BY client_employee_id1 ORDER BY row_no DESC) = 1
), x AS (
  SELECT e.employee_number, e.company_id, e.code, e.ended, t.client_employee_id1 AS tid, t.end_date, t.t_status
  FROM e LEFT JOIN t ON t.client_employee_id1 = e.employee_number
  WHERE e.ended IS NOT NULL OR e.code IN ('T', 'TERM', 'TERMINATED', 'I', 'INACTIVE')
)
SELECT employee_number, company_id, c."check", c.status FROM x,
LATERAL (VALUES
  ('termination_date', CASE WHEN ended IS NULL THEN 'FAIL' ELSE 'PASS' END),
  ('derived_status', 'PASS'),
  ('target_end_date', CASE WHEN tid IS NULL OR coalesce(trim(end_date), '') = '' THEN 'FAIL' ELSE 'PASS' END),
  ('target_status', CASE WHEN coalesce(trim(t_status), '') = '' OR t_status <> 'Terminated' THEN 'FAIL' ELSE 'PASS' END),
  ('code', CASE WHEN coalesce(code, '') IN ('T', 'TERM', 'TERMINATED', 'I', 'INACTIVE') THEN 'PASS' ELSE 'WARN' END)
) AS c("check", status)
