-- Budget of every employment row: the first department whose name contains the cost center's leading digits.
WITH fetches AS (
  SELECT endpoint, page_no, body::JSON AS doc FROM landed_pages
  WHERE endpoint = 'expense/departments' AND status_code = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY endpoint, page_no ORDER BY fetched_at DESC, row_no DESC) = 1
), pages AS (
  SELECT endpoint, page_no, CASE
      WHEN json_type(doc) = 'ARRAY' THEN doc
      WHEN json_type(doc, '$.Resources') = 'ARRAY' THEN json_extract(doc, '$.Resources')
      WHEN json_type(doc, '$.users') = 'ARRAY' THEN json_extract(doc, '$.users')
      WHEN json_type(doc, '$.vendors') = 'ARRAY' THEN json_extract(doc, '$.vendors')
      WHEN json_type(doc, '$.bills') = 'ARRAY' THEN json_extract(doc, '$.bills')
      WHEN json_type(doc, '$.payments') = 'ARRAY' THEN json_extract(doc, '$.payments')
      WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items')
      WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data')
      WHEN json_type(doc, '$.content') = 'ARRAY' THEN json_extract(doc, '$.content')
      WHEN json_type(doc, '$.values') = 'ARRAY' THEN json_extract(doc, '$.values')
      WHEN json_type(doc, '$.results') = 'ARRAY' THEN json_extract(doc, '$.results')
      ELSE json_array(doc) END AS recs
  FROM fetches
), positions AS (
  SELECT endpoint, page_no, recs, unnest(generate_series(0, json_array_length(recs)::BIGINT - 1)) AS position FROM pages
), records AS (
  SELECT endpoint, page_no, position, json_extract(recs, '$[' || position || ']') AS rec FROM positions
), deps AS (
  SELECT page_no, position, json_extract_string(rec, '$.name') AS name FROM records WHERE json_extract_string(rec, '$.name') IS NOT NULL
), e AS (
  SELECT row_no, nullif(regexp_replace(substr(coalesce(CASE WHEN trim(cost_center) <> '' THEN cost_center END,
                                                     CASE WHEN trim(cost_center_code) <> '' THEN cost_center_code END), 1, 4), '[^0-9]', '', 'g'), '') AS prefix
  FROM employment
)
SELECT e.row_no, e.prefix, arg_min(d.name, (d.page_no, d.position)) AS budget
FROM e LEFT JOIN deps d ON e.prefix IS NOT NULL AND contains(d.name, e.prefix)
GROUP BY e.row_no, e.prefix
