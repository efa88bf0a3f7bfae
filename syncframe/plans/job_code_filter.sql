-- Employment rows whose job code is one of the ten smallest codes, leading zeros ignored.
WITH c AS (
  SELECT DISTINCT trim(primary_job_code) AS c FROM employment WHERE trim(primary_job_code) <> '' ORDER BY c LIMIT 10
), allowed AS (SELECT ltrim(c, '0') AS a FROM c)
SELECT row_no, primary_job_code FROM employment
WHERE trim(primary_job_code) <> ''
  AND (trim(primary_job_code) IN (SELECT a FROM allowed) OR ltrim(trim(primary_job_code), '0') IN (SELECT a FROM allowed))
