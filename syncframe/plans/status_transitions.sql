-- Approve bills at even positions and void those at odd ones, plus an approve of an unknown id; guarded by status.
WITH fetches AS (
  SELECT endpoint, page_no, body::JSON AS doc FROM landed_pages
  WHERE endpoint = 'expense/bills' AND status_code = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY endpoint, page_no ORDER BY fetched_at DESC, row_no DESC) = 1
), pages AS (
  SELECT endpoint, page_no, doc, CASE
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
  SELECT endpoint, page_no, position, json_extract(recs, '$[' || position || ']') AS rec,
         coalesce(json_extract_string(recs, '$[' || position || '].id'), json_extract_string(recs, '$[' || position || '].uuid')) AS record_id
  FROM positions
), bills AS (
  SELECT record_id AS bill_id, page_no, position, json_extract_string(rec, '$.vendorId') AS vendor_id,
    json_extract_string(rec, '$.totalAmount') AS total_text,
    coalesce(lower(nullif(trim(json_extract_string(rec, '$.status')), '')), 'open') AS status
  FROM records WHERE record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY page_no DESC, position DESC) = 1
), commands AS (
  SELECT bill_id, CASE WHEN position % 2 = 0 THEN 'approve' ELSE 'void' END AS command FROM bills
  UNION ALL SELECT 'missing', 'approve'
), x AS (
  SELECT c.bill_id, c.command, b.status,
    CASE WHEN c.command = 'approve' THEN b.status = 'open' ELSE b.status NOT IN ('paid', 'voided') END AS allowed
  FROM commands c LEFT JOIN bills b ON b.bill_id = c.bill_id
)
SELECT bill_id, command,
  CASE WHEN status IS NOT NULL AND allowed THEN 'success' ELSE 'error' END AS result,
  CASE WHEN status IS NULL THEN 'not_found' WHEN NOT allowed THEN 'not_allowed' END AS reason,
  CASE WHEN status IS NULL THEN NULL WHEN allowed THEN CASE WHEN command = 'approve' THEN 'approved' ELSE 'voided' END ELSE status END AS new_status
FROM x
