-- Employment rows eligible for an expense account (no job code list).
SELECT row_no, employee_type_code FROM employment
WHERE upper(trim(employee_type_code)) IN ('FTC', 'HRC')
   OR (upper(trim(employee_type_code)) = 'PRD'
       AND (full_or_part_time IS NULL OR lower(trim(full_or_part_time)) IN ('full time', 'fulltime', 'full', 'ft', 'f', '')))
