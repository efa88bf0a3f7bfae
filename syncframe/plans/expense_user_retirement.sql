-- Expense users whose employees have all left are retired; every other user keeps its flag, with the reason.
WITH emp AS (
  SELECT employee_id, nullif(trim(termination_date), '') IS NULL AND coalesce(upper(trim(employee_status_code)), '') NOT IN ('T', 'L', 'R') AS active
  FROM employment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), per AS (
  SELECT employee_id, nullif(lower(trim(email_address)), '') AS email FROM person
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), owners AS (
  SELECT email, bool_or(active) AS active FROM emp JOIN per USING (employee_id) WHERE email IS NOT NULL AND trim(employee_id) <> '' GROUP BY email
), users AS (
  SELECT coalesce(nullif(trim(uuid), ''), nullif(trim(id), '')) AS target_id, lower(trim(email)) AS email, coalesce(retired, false) AS retired
  FROM expense_target WHERE coalesce(nullif(trim(uuid), ''), nullif(trim(id), '')) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coalesce(nullif(trim(uuid), ''), nullif(trim(id), '')) ORDER BY row_no DESC) = 1
), x AS (
  SELECT target_id, retired, CASE WHEN active IS NULL THEN 'no_employee' WHEN active THEN 'active' WHEN retired THEN 'already_retired' END AS reason
  FROM users LEFT JOIN owners USING (email)
)
SELECT target_id, CASE WHEN reason IS NULL THEN 'retire' ELSE 'skip' END, reason, retired OR reason IS NULL FROM x
