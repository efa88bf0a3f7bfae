-- Expense, mileage and travel status of every employment row.
SELECT row_no,
  CASE WHEN trim(coalesce(termination_date, '')) <> '' THEN 'T'
       WHEN upper(trim(employee_status_code)) IN ('A', 'T', 'L', 'R') THEN upper(trim(employee_status_code))
       ELSE 'A' END AS expense_status,
  CASE WHEN trim(coalesce(date_of_termination, '')) <> '' OR trim(coalesce(termination_date, '')) <> ''
            OR coalesce(upper(trim(employee_status_code)) IN ('T', 'TERM', 'TERMINATED', 'I', 'INACTIVE'), false) THEN 'Terminated'
       WHEN (trim(coalesce(employee_status_start_date, '')) <> '' AND trim(coalesce(employee_status_expected_end_date, '')) = '')
            OR coalesce(upper(trim(employee_status_code)) IN ('L', 'LOA', 'LEAVE'), false) THEN 'Leave'
       ELSE 'Active' END AS mileage_status,
  CASE WHEN trim(coalesce(employee_status_code, '')) <> '' THEN upper(trim(employee_status_code)) = 'A'
       ELSE trim(coalesce(termination_date, '')) = '' END AS travel_active
FROM employment
