-- Typed employee rows: status from the code only, dates as written, supervisor email, and the quarantine flag.
SELECT row_no, employee_number, company_id,
  CASE WHEN upper(trim(employee_status_code)) IN ('A', 'T', 'L', 'R') THEN upper(trim(employee_status_code)) ELSE 'A' END AS status,
  CASE WHEN regexp_matches(original_hire_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(original_hire_date, 1, 10), '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_matches(termination_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(termination_date, 1, 10), '%Y-%m-%d')::DATE END,
  lower(coalesce(nullif(trim(supervisor_email_address), ''), nullif(trim(supervisor.email_address), ''))) AS supervisor_email,
  coalesce(trim(employee_number), '') = '' OR coalesce(trim(employee_id), '') = '' AS quarantined
FROM employment
