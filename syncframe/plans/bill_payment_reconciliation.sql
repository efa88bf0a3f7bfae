-- Every bill against the payments made on it, with the first finding.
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
), bills AS (
  SELECT id AS bill_id, coalesce(lower(nullif(trim(rec->>'$.status'), '')), 'open') AS bill_status,
    coalesce(nullif(TRY_CAST(rec->>'$.totalAmount' AS DECIMAL(18,2)), 0),
      list_sum(list_transform(CAST(json_extract(rec, '$.billLineItems[*].amount') AS DECIMAL(18,2)[]), lambda a: coalesce(a, 0))), 0)::DECIMAL(18,2) AS total
  FROM records WHERE endpoint = 'expense/bills'
), payments AS (
  SELECT nullif(rec->>'$.billId', '') AS bill_id, coalesce(TRY_CAST(trim(rec->>'$.amount') AS DECIMAL(18,2)), 0) AS amount,
    coalesce(upper(nullif(trim(rec->>'$.status'), '')), 'PENDING') AS status
  FROM records WHERE endpoint = 'expense/payments'
), sums AS (
  SELECT bill_id, coalesce(sum(amount) FILTER (WHERE status IN ('COMPLETED', 'PAID')), 0) AS paid,
    coalesce(sum(amount) FILTER (WHERE status NOT IN ('COMPLETED', 'PAID', 'FAILED', 'ERROR', 'CANCELLED', 'CANCELED', 'VOIDED')), 0) AS pending
  FROM payments WHERE bill_id IS NOT NULL GROUP BY bill_id
), x AS (
  SELECT coalesce(b.bill_id, s.bill_id) AS bill_id, bill_status, total, coalesce(paid, 0) AS paid, coalesce(pending, 0) AS pending
  FROM bills b FULL JOIN sums s ON b.bill_id = s.bill_id
)
SELECT bill_id, bill_status, total, paid, pending, total - paid - pending,
  CASE WHEN bill_status IS NULL THEN 'unknown_bill' WHEN total - paid - pending < 0 THEN 'overpaid'
       WHEN bill_status = 'paid' AND paid < total THEN 'paid_short'
       WHEN bill_status <> 'paid' AND total > 0 AND paid >= total THEN 'not_marked_paid' END
FROM x
