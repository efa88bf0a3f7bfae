-- Does each target driver's HR manager match its Manager Name attribute.
WITH t AS (
  SELECT client_employee_id1 AS employee_number,
         (list_filter(custom_variables, lambda v: v.name = 'Manager Name'))[1].value AS tm
  FROM driver_target QUALIFY row_number() OVER (PARTITION BY client_employee_id1 ORDER BY row_no DESC) = 1
), s AS (
  SELECT employee_number, nullif(trim(concat_ws(' ', trim(supervisor_first_name), trim(supervisor_last_name))), '') AS hr
  FROM supervisor WHERE trim(employee_number) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY row_no) = 1
), x AS (
  SELECT t.employee_number, s.hr AS hr_manager, CASE WHEN trim(t.tm) <> '' THEN t.tm END AS target_manager
  FROM t LEFT JOIN s ON s.employee_number = t.employee_number
)
SELECT employee_number, hr_manager, target_manager,
  CASE WHEN hr_manager IS NULL THEN 'WARN' WHEN target_manager IS NULL OR target_manager <> hr_manager THEN 'FAIL' ELSE 'PASS' END
FROM x
