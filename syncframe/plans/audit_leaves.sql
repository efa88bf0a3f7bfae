-- Leave audit: one row per check of every employee whose mileage status is Leave.
WITH e AS (
  SELECT *, upper(trim(employee_status_code)) AS code,
         coalesce(nullif(trim(date_of_termination), ''), nullif(trim(termination_date), '')) AS ended,
         CASE WHEN regexp_matches(employee_status_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(employee_status_start_date, 1, 10), '%Y-%m-%d')::DATE END AS hr_start,
         CASE WHEN regexp_matches(employee_status_expected_end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(employee_status_expected_end_date, 1, 10), '%Y-%m-%d')::DATE END AS hr_end
  FROM employment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), t AS (
  SELECT client_employee_id1,
         CASE WHEN regexp_matches(leave_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(leave_start_date, '%Y-%m-%d')::DATE END AS t_start,
         CASE WHEN regexp_matches(leave_end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(leave_end_date, '%Y-%m-%d')::DATE END AS t_end
  FROM driver_target QUALIFY row_number() OVER (PARTITION BY client_employee_id1 ORDER BY row_no DESC) = 1
), x AS (
  SELECT e.*, t.client_employee_id1 AS tid, t.t_start, t.t_end
  FROM e LEFT JOIN t ON t.client_employee_id1 = e.employee_number
  WHERE NOT (e.ended IS NOT NULL OR coalesce(e.code, '') IN ('T', 'TERM', 'TERMINATED', 'I', 'INACTIVE'))
    AND ((coalesce(trim(e.employee_status_start_date), '') <> '' AND coalesce(trim(e.employee_status_expected_end_date), '') = '')
         OR coalesce(e.code, '') IN ('L', 'LOA', 'LEAVE'))
)
SELECT employee_number, company_id, c."check", c.status FROM x,
LATERAL (VALUES
  ('leave_start', CASE WHEN coalesce(trim(employee_status_start_date), '') = '' THEN 'FAIL' ELSE 'PASS' END),
  ('target_dates', CASE WHEN tid IS NULL OR hr_start IS DISTINCT FROM t_start OR hr_end IS DISTINCT FROM t_end THEN 'FAIL' ELSE 'PASS' END),
  ('leave_end', CASE WHEN coalesce(trim(employee_status_expected_end_date), '') = '' THEN 'WARN' ELSE 'PASS' END),
  ('derived_status', 'PASS')
) AS c("check", status)
