-- Org level 1-4 labels (last row per level and code) and the work location name of every employment row.
WITH fetches AS (
  SELECT endpoint, page_no, body::JSON AS doc FROM landed_pages
  WHERE endpoint = 'hr/locations' AND status_code = 200 AND json_valid(body)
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
), loc AS (
  SELECT json_extract_string(rec, '$.locationCode') AS code, arg_max(json_extract_string(rec, '$.description'), (page_no, position)) AS location
  FROM records WHERE json_extract_string(rec, '$.locationCode') IS NOT NULL GROUP BY 1
), lab AS (
  SELECT level, code, coalesce(nullif(trim(long_description), ''), nullif(trim(description), '')) AS label FROM org_level
  QUALIFY row_number() OVER (PARTITION BY level, code ORDER BY row_no DESC) = 1
)
SELECT e.row_no, l1.label AS org1, l2.label AS org2, l3.label AS org3, l4.label AS org4, loc.location
FROM employment e
LEFT JOIN lab l1 ON l1.level = 1 AND l1.code = trim(e.org_level1_code)
LEFT JOIN lab l2 ON l2.level = 2 AND l2.code = trim(e.org_level2_code)
LEFT JOIN lab l3 ON l3.level = 3 AND l3.code = trim(e.org_level3_code)
LEFT JOIN lab l4 ON l4.level = 4 AND l4.code = trim(e.org_level4_code)
LEFT JOIN loc ON loc.code = trim(e.primary_work_location_code)
