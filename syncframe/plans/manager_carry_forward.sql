-- Manager name of each target driver: the HR supervisor's name, else the target's first Manager Name attribute.
WITH t AS (
  SELECT * FROM driver_target QUALIFY row_number() OVER (PARTITION BY client_employee_id1 ORDER BY row_no DESC) = 1
), s AS (
  SELECT employee_number, nullif(trim(concat_ws(' ', trim(supervisor_first_name), trim(supervisor_last_name))), '') AS hr
  FROM supervisor WHERE trim(employee_number) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY row_no) = 1
), x AS (
  SELECT t.client_employee_id1 AS employee_number, s.hr,
         nullif(trim((list_filter(t.custom_variables, lambda v: v.name = 'Manager Name'))[1].value), '') AS tm_check,
         (list_filter(t.custom_variables, lambda v: v.name = 'Manager Name'))[1].value AS tm_raw
  FROM t LEFT JOIN s ON s.employee_number = t.client_employee_id1
)
SELECT employee_number,
  coalesce(hr, CASE WHEN tm_check IS NOT NULL THEN tm_raw END) AS manager_name,
  CASE WHEN hr IS NOT NULL THEN 'hr' WHEN tm_check IS NOT NULL THEN 'target' END AS source
FROM x
