-- First person row per employee id.
SELECT employee_id, row_no, email_address FROM person
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
