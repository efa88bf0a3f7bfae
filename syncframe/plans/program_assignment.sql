-- Mileage program by job code under the default rule: even last digit FAVR (21232), odd CPM (21233).
SELECT row_no,
  CASE WHEN trim(coalesce(primary_job_code, '')) <> '' AND regexp_matches(right(trim(primary_job_code), 1), '[0-9]')
       THEN CASE WHEN right(trim(primary_job_code), 1)::INT % 2 = 0 THEN 21232 ELSE 21233 END END AS program_id
FROM employment
