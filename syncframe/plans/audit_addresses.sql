-- Street, city, state and postal code of each target driver compared with HR person data.
WITH t AS (
  SELECT * FROM driver_target QUALIFY row_number() OVER (PARTITION BY client_employee_id1 ORDER BY row_no DESC) = 1
), e AS (
  SELECT employee_number, employee_id FROM employment WHERE trim(employee_number) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY row_no) = 1
), p AS (
  SELECT * FROM person WHERE trim(employee_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
), x AS (
  SELECT t.client_employee_id1 AS employee_number, p.address_line1, t.address1, p.address_city, t.city,
         p.address_state, t.state_province, p.address_zip_code, t.postal_code
  FROM t JOIN e ON e.employee_number = t.client_employee_id1 JOIN p ON p.employee_id = e.employee_id
)
SELECT employee_number, c.field, CASE WHEN nullif(trim(c.h), '') IS NOT DISTINCT FROM nullif(trim(c.v), '') THEN 'PASS' ELSE 'FAIL' END
FROM x, LATERAL (VALUES
  ('street', address_line1, address1),
  ('city', address_city, city),
  ('state', address_state, state_province),
  ('postal_code', address_zip_code, postal_code)
) AS c(field, h, v)
