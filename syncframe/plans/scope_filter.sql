-- Employment rows of company QX4T1 with type FTC or HRC.
SELECT row_no, employee_number, employee_type_code FROM employment
WHERE company_id = 'QX4T1' AND upper(trim(employee_type_code)) IN ('FTC', 'HRC')
