-- HR dates as written: the first 10 characters as a date, or the raw text in the mileage form.
WITH d AS (
  SELECT row_no, termination_date AS raw,
    CASE WHEN regexp_matches(original_hire_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(original_hire_date, 1, 10), '%Y-%m-%d')::DATE END AS hire_date,
    CASE WHEN regexp_matches(termination_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(termination_date, 1, 10), '%Y-%m-%d')::DATE END AS term
  FROM employment
)
SELECT row_no, hire_date, term, CASE WHEN term IS NOT NULL THEN strftime(term, '%Y-%m-%d') ELSE raw END FROM d
