-- New-hire audit of every assigned employee: program and contact fields must be present; existing drivers warn.
WITH a AS (
  SELECT * FROM assignment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), e AS (
  SELECT * FROM employment WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), p AS (
  SELECT * FROM person WHERE trim(employee_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), t AS (
  SELECT DISTINCT client_employee_id1 FROM driver_target
), x AS (
  SELECT a.employee_number, a.company_id, e.original_hire_date, nullif(trim(e.primary_job_code), '') AS job,
         p.first_name, p.last_name, p.email_address, p.address_line1, p.address_city, p.address_state, p.address_zip_code,
         t.client_employee_id1 AS tid
  FROM a
  LEFT JOIN e ON e.employee_number = a.employee_number AND e.company_id = a.company_id
  LEFT JOIN p ON p.employee_id = coalesce(CASE WHEN trim(e.employee_id) <> '' THEN e.employee_id END,
                                          CASE WHEN trim(a.employee_id) <> '' THEN a.employee_id END)
  LEFT JOIN t ON t.client_employee_id1 = a.employee_number
)
SELECT employee_number, company_id, c."check", c.status FROM x, LATERAL (VALUES
  ('program', CASE WHEN job IS NOT NULL AND regexp_matches(right(job, 1), '[0-9]') THEN 'PASS' ELSE 'FAIL' END),
  ('first_name', CASE WHEN coalesce(trim(first_name), '') = '' THEN 'FAIL' ELSE 'PASS' END),
  ('last_name', CASE WHEN coalesce(trim(last_name), '') = '' THEN 'FAIL' ELSE 'PASS' END),
  ('email', CASE WHEN coalesce(trim(email_address), '') = '' THEN 'FAIL' ELSE 'PASS' END),
  ('address1', CASE WHEN coalesce(trim(address_line1), '') = '' THEN 'FAIL' ELSE 'PASS' END),
  ('city', CASE WHEN coalesce(trim(address_city), '') = '' THEN 'FAIL' ELSE 'PASS' END),
  ('state', CASE WHEN coalesce(trim(address_state), '') = '' THEN 'FAIL' ELSE 'PASS' END),
  ('postal_code', CASE WHEN coalesce(trim(address_zip_code), '') = '' THEN 'FAIL' ELSE 'PASS' END),
  ('in_target', CASE WHEN tid IS NOT NULL THEN 'WARN' ELSE 'PASS' END),
  ('start_date', CASE WHEN coalesce(trim(original_hire_date), '') = '' THEN 'WARN' ELSE 'PASS' END)
) AS c("check", status)
