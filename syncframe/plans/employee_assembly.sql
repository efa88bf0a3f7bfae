-- Which employment, assignment, person and supervisor rows make up each employee.
WITH e AS (
  SELECT employee_number, company_id, row_no AS employment_row, employee_id FROM employment
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), a AS (
  SELECT employee_number, company_id, min(row_no) AS r FROM assignment
  WHERE trim(employee_number) <> '' AND trim(company_id) <> '' GROUP BY ALL
), p AS (
  SELECT employee_id, min(row_no) AS r FROM person WHERE trim(employee_id) <> '' GROUP BY ALL
), s AS (
  SELECT employee_number, company_id, min(row_no) AS r FROM supervisor
  WHERE trim(employee_number) <> '' AND trim(company_id) <> '' GROUP BY ALL
)
SELECT e.employee_number, e.company_id, e.employment_row, a.r AS assignment_row, p.r AS person_row, s.r AS supervisor_row
FROM e
LEFT JOIN a ON a.employee_number = e.employee_number AND a.company_id = e.company_id
LEFT JOIN p ON p.employee_id = e.employee_id
LEFT JOIN s ON s.employee_number = e.employee_number AND s.company_id = e.company_id
