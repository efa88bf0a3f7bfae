-- First 100 employees of each travel sync phase by lowest assignment row.
WITH n AS (SELECT employee_number, min(row_no) AS first_row FROM assignment GROUP BY ALL),
s AS (
  SELECT * FROM supervisor WHERE trim(employee_number) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY row_no DESC) = 1
), p AS (
  SELECT n.employee_number, n.first_row,
    CASE WHEN trim(coalesce(s.supervisor_employee_id, '')) = '' THEN 1 ELSE 2 END AS phase
  FROM n JOIN s ON s.employee_number = n.employee_number
)
SELECT employee_number, phase FROM p
QUALIFY row_number() OVER (PARTITION BY phase ORDER BY first_row, employee_number) <= 100
