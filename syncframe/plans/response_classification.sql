-- Every landed response as success or failure, with its error message and whether a retry makes sense.
WITH r AS (
  SELECT row_no, endpoint, status_code, body, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM landed_pages
), c AS (
  SELECT *, status_code BETWEEN 200 AND 299 AND doc IS NOT NULL AS success,
    CASE WHEN doc IS NOT NULL AND json_type(doc) = 'OBJECT' THEN coalesce(
      CASE WHEN trim(CASE WHEN json_type(doc, '$.message') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.message') END) <> '' THEN CASE WHEN json_type(doc, '$.message') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.message') END END,
      CASE WHEN trim(CASE WHEN json_type(doc, '$.error.message') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.error.message') END) <> '' THEN CASE WHEN json_type(doc, '$.error.message') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.error.message') END END,
      CASE WHEN trim(CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN json_extract_string(doc, '$.error') END) <> '' THEN CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN json_extract_string(doc, '$.error') END END,
      CASE WHEN trim(CASE WHEN json_type(doc, '$.errors[0].message') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.errors[0].message') END) <> '' THEN CASE WHEN json_type(doc, '$.errors[0].message') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.errors[0].message') END END,
      CASE WHEN trim(CASE WHEN json_type(doc, '$.errors[0].text') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.errors[0].text') END) <> '' THEN CASE WHEN json_type(doc, '$.errors[0].text') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.errors[0].text') END END,
      CASE WHEN trim(CASE WHEN json_type(doc, '$.errors[0]') = 'VARCHAR' THEN json_extract_string(doc, '$.errors[0]') END) <> '' THEN CASE WHEN json_type(doc, '$.errors[0]') = 'VARCHAR' THEN json_extract_string(doc, '$.errors[0]') END END,
      CASE WHEN trim(CASE WHEN json_type(doc, '$.detail') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.detail') END) <> '' THEN CASE WHEN json_type(doc, '$.detail') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(doc, '$.detail') END END) END AS from_object
  FROM r
)
SELECT row_no, endpoint, status_code, success,
  CASE WHEN NOT success THEN coalesce(from_object, substr(body, 1, 500)) END AS message,
  status_code IN (429, 500, 502, 503, 504) AS retryable
FROM c
