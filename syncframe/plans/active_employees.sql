-- Employment rows whose raw status code reads as A.
SELECT row_no, employee_number, company_id FROM employment WHERE upper(trim(employee_status_code)) = 'A'
