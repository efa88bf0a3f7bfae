-- Unpaid target bills past due on 2025-12-31, with days until due (negative when late).
WITH fetches AS (
  SELECT endpoint, page_no, body::JSON AS doc FROM landed_pages
  WHERE endpoint = 'expense/bills' AND status_code = 200 AND json_valid(body)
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
), bills AS (
  SELECT page_no, position,
    coalesce(json_extract_string(rec, '$.id'), json_extract_string(rec, '$.uuid')) AS bill_id,
    json_extract_string(rec, '$.vendorId') AS vendor_id,
    json_extract_string(rec, '$.invoice.number') AS number,
    CASE WHEN regexp_matches(json_extract_string(rec, '$.invoice.date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(json_extract_string(rec, '$.invoice.date'), '%Y-%m-%d')::DATE END AS inv_date,
    CASE WHEN regexp_matches(json_extract_string(rec, '$.dueDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(json_extract_string(rec, '$.dueDate'), '%Y-%m-%d')::DATE END AS due_text_date,
    TRY_CAST(trim(json_extract_string(rec, '$.totalAmount')) AS DECIMAL(18,2)) AS total_amount,
    coalesce(lower(nullif(trim(json_extract_string(rec, '$.status')), '')), 'open') AS status,
    rec
  FROM records
), latest AS (
  SELECT * FROM bills WHERE bill_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY page_no DESC, position DESC) = 1
), d AS (
  SELECT bill_id, status, coalesce(due_text_date, (inv_date + INTERVAL 30 DAY)::DATE) AS due_date FROM latest
)
SELECT bill_id, due_date, (due_date - DATE '2025-12-31')::INT AS days_until_due
FROM d WHERE due_date IS NOT NULL AND due_date < DATE '2025-12-31' AND status NOT IN ('paid', 'voided')
