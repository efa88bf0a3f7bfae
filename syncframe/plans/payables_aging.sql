-- What is owed to each vendor on 2025-12-31, by days late.
WITH fetches AS (
  SELECT endpoint, page_no, body::JSON AS doc FROM landed_pages WHERE status_code = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY endpoint, page_no ORDER BY fetched_at DESC, row_no DESC) = 1
), pages AS (
  SELECT endpoint, page_no, CASE WHEN json_type(doc) = 'ARRAY' THEN doc ELSE coalesce(list_filter(
    list_transform(['Resources', 'users', 'vendors', 'bills', 'payments', 'items', 'data', 'content', 'values', 'results'],
      lambda k: json_extract(doc, '$.' || k)), lambda x: json_type(x) = 'ARRAY')[1], json_array(doc)) END AS recs FROM fetches
), positions AS (
  SELECT *, unnest(generate_series(0, json_array_length(recs)::BIGINT - 1)) AS position FROM pages
), found AS (
  SELECT endpoint, page_no, position, json_extract(recs, '$[' || position || ']') AS rec FROM positions
), records AS (
  SELECT endpoint, coalesce(rec->>'$.id', rec->>'$.uuid') AS id, rec FROM found WHERE coalesce(rec->>'$.id', rec->>'$.uuid') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY endpoint, id ORDER BY page_no DESC, position DESC) = 1
), dated AS (
  SELECT rec, CASE WHEN regexp_full_match(trim(rec->>'$.dueDate'), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(rec->>'$.dueDate') AS DATE) END AS due,
    CASE WHEN regexp_full_match(trim(rec->>'$.invoice.date'), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(trim(rec->>'$.invoice.date') AS DATE) END AS invoiced
  FROM records
  WHERE endpoint = 'expense/bills' AND coalesce(lower(trim(rec->>'$.status')), 'open') NOT IN ('paid', 'voided')
), bills AS (
  SELECT nullif(trim(rec->>'$.vendorId'), '') AS vendor_id, coalesce(TRY_CAST(rec->>'$.amountDue' AS DECIMAL(18,2)), 0) AS owed,
    date_diff('day', coalesce(due, coalesce(invoiced, DATE '2025-12-31') + 30), DATE '2025-12-31') AS late
  FROM dated
), vendors AS (
  SELECT id AS vendor_id, nullif(trim(rec->>'$.name'), '') AS vendor_name FROM records WHERE endpoint = 'expense/vendors'
)
SELECT b.vendor_id, any_value(vendor_name), count(*),
  coalesce(sum(owed) FILTER (WHERE late <= 0), 0), coalesce(sum(owed) FILTER (WHERE late BETWEEN 1 AND 30), 0),
  coalesce(sum(owed) FILTER (WHERE late BETWEEN 31 AND 60), 0), coalesce(sum(owed) FILTER (WHERE late BETWEEN 61 AND 90), 0),
  coalesce(sum(owed) FILTER (WHERE late > 90), 0), sum(owed)
FROM bills b LEFT JOIN vendors v ON v.vendor_id = b.vendor_id GROUP BY b.vendor_id
