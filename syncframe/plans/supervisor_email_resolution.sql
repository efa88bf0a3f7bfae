-- Supervisor email of each employee from the first lookup step that finds one.
WITH e AS (
  SELECT * FROM employment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), s AS (
  SELECT * FROM supervisor WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), p AS (
  SELECT employee_id, nullif(lower(trim(email_address)), '') AS email FROM person WHERE trim(employee_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), m AS (
  SELECT employee_number, company_id, employee_id FROM employment WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), x AS (
  SELECT e.employee_number, e.company_id,
    lower(coalesce(nullif(trim(e.supervisor_email_address), ''), nullif(trim(e.supervisor.email_address), ''))) AS d,
    nullif(lower(trim(s.supervisor_email)), '') AS t,
    pm.email AS bi, pn.email AS bn
  FROM e
  LEFT JOIN s ON s.employee_number = e.employee_number AND s.company_id = e.company_id
  LEFT JOIN p pm ON pm.employee_id = coalesce(CASE WHEN trim(e.supervisor_employee_id) <> '' THEN e.supervisor_employee_id END,
                                              CASE WHEN trim(e.supervisor.employee_id) <> '' THEN e.supervisor.employee_id END)
  LEFT JOIN m ON m.employee_number = coalesce(CASE WHEN trim(e.supervisor_employee_number) <> '' THEN e.supervisor_employee_number END,
                                              CASE WHEN trim(e.supervisor.employee_number) <> '' THEN e.supervisor.employee_number END)
             AND m.company_id = e.company_id
  LEFT JOIN p pn ON pn.employee_id = m.employee_id
)
SELECT employee_number, company_id, coalesce(d, t, bi, bn),
  CASE WHEN d IS NOT NULL THEN 'direct' WHEN t IS NOT NULL THEN 'table' WHEN bi IS NOT NULL THEN 'manager_id'
       WHEN bn IS NOT NULL THEN 'manager_number' END
FROM x
