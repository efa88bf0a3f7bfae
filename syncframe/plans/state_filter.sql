-- Employment rows whose employee lives in CA, TX or NY.
SELECT row_no, employee_id FROM employment e
WHERE EXISTS (SELECT 1 FROM person p WHERE p.employee_id = e.employee_id AND upper(trim(p.address_state)) IN ('CA', 'TX', 'NY'))
