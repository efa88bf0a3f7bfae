-- Employment rows whose supervisor has at least 50 reports.
WITH m AS (
  SELECT trim(supervisor_employee_id) AS manager_id FROM employment WHERE trim(supervisor_employee_id) <> ''
  GROUP BY ALL HAVING count(*) >= 50
)
SELECT row_no, employee_number, manager_id FROM (
  SELECT row_no, employee_number,
    coalesce(nullif(trim(supervisor_employee_id), ''), nullif(trim(supervisor.employee_id), '')) AS manager_id
  FROM employment
) WHERE manager_id IN (SELECT manager_id FROM m)
