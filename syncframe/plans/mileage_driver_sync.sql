-- Every assigned employee planned as a mileage driver: skip with a reason, update or create.
WITH a AS (
  SELECT * FROM assignment QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), e AS (
  SELECT * FROM employment WHERE trim(employee_number) <> '' AND trim(company_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY employee_number, company_id ORDER BY row_no) = 1
), t AS (
  SELECT * FROM driver_target QUALIFY row_number() OVER (PARTITION BY client_employee_id1 ORDER BY row_no DESC) = 1
), x AS (
  SELECT a.employee_number, a.company_id, a.employee_id AS asg_id, e.row_no AS erow, nullif(trim(e.primary_job_code), '') AS job,
    t.client_employee_id1 AS tid, CASE WHEN regexp_matches(t.end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(t.end_date, '%Y-%m-%d')::DATE END AS t_end
  FROM a
  LEFT JOIN e ON e.employee_number = a.employee_number AND e.company_id = a.company_id
  LEFT JOIN t ON t.client_employee_id1 = a.employee_number
), p AS (
  SELECT *, CASE WHEN job IS NOT NULL AND regexp_matches(right(job, 1), '[0-9]')
                 THEN CASE WHEN right(job, 1)::INT % 2 = 0 THEN 21232 ELSE 21233 END END AS program_id
  FROM x
), r AS (
  SELECT *, CASE WHEN coalesce(trim(employee_number), '') = '' OR coalesce(trim(asg_id), '') = '' THEN 'missing_id'
                 WHEN t_end IS NOT NULL AND t_end <= DATE '2025-12-31' THEN 'terminated'
                 WHEN erow IS NULL THEN 'no_employment'
                 WHEN program_id IS NULL THEN 'no_program' END AS reason
  FROM p
)
SELECT employee_number, company_id,
  CASE WHEN reason IS NOT NULL THEN 'skip' WHEN tid IS NOT NULL THEN 'update' ELSE 'create' END AS action,
  reason, program_id::INT
FROM r
