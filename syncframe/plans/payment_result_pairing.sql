-- Bulk payment results paired with payment requests by bill id; a result with an id is a created payment.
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
), pfetches AS (
  SELECT endpoint, page_no, body::JSON AS doc FROM landed_pages
  WHERE endpoint = 'expense/payments' AND status_code = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY endpoint, page_no ORDER BY fetched_at DESC, row_no DESC) = 1
), ppages AS (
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
  FROM pfetches
), ppositions AS (
  SELECT endpoint, page_no, recs, unnest(generate_series(0, json_array_length(recs)::BIGINT - 1)) AS position FROM ppages
), precords AS (
  SELECT endpoint, page_no, position, json_extract(recs, '$[' || position || ']') AS rec,
         coalesce(json_extract_string(recs, '$[' || position || '].id'), json_extract_string(recs, '$[' || position || '].uuid')) AS record_id
  FROM ppositions
), busy AS (
  SELECT DISTINCT json_extract_string(rec, '$.billId') AS bill_id FROM precords
  WHERE upper(trim(json_extract_string(rec, '$.status'))) IN ('PENDING', 'PROCESSING', 'SCHEDULED', 'IN_PROGRESS', 'COMPLETED', 'PAID')
    AND json_extract_string(rec, '$.billId') IS NOT NULL
), plan AS (
  SELECT b.bill_id, TRY_CAST(trim(b.total_text) AS DECIMAL(18,2)) AS amount, u.bill_id IS NOT NULL AS is_busy
  FROM bills b LEFT JOIN busy u ON u.bill_id = b.bill_id
  WHERE b.status IN ('approved', 'scheduled')
), planned AS (
  SELECT bill_id,
    CASE WHEN is_busy THEN 'skip' WHEN amount IS NULL OR amount <= 0 THEN 'error' ELSE 'create' END AS action,
    CASE WHEN is_busy THEN 'already_paid' WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount' END AS reason,
    amount
  FROM plan
), results AS (
  SELECT json_extract_string(rec, '$.billId') AS bill_id,
    arg_max_null(CASE WHEN trim(record_id) <> '' THEN record_id END, (page_no, position)) AS payment_id
  FROM precords WHERE json_extract_string(rec, '$.billId') IS NOT NULL GROUP BY 1
)
SELECT p.bill_id, CASE WHEN r.payment_id IS NOT NULL THEN 'created' ELSE 'error' END,
  CASE WHEN r.payment_id IS NULL THEN 'no_result' END, r.payment_id
FROM planned p LEFT JOIN results r ON r.bill_id = p.bill_id
WHERE p.action = 'create'
