-- Travel sync phase of each assigned employee number.
WITH n AS (SELECT DISTINCT employee_number FROM assignment),
s AS (
  SELECT * FROM supervisor WHERE trim(employee_number) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY row_no DESC) = 1
)
SELECT n.employee_number,
  CASE WHEN s.row_no IS NULL THEN NULL WHEN trim(coalesce(s.supervisor_employee_id, '')) = '' THEN 1 ELSE 2 END AS phase,
  CASE WHEN s.row_no IS NULL THEN 'no_supervisor_row' END AS reason
FROM n LEFT JOIN s ON s.employee_number = n.employee_number
