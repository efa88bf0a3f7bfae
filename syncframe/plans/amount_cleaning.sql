-- Target payment amounts as exact decimals (junk as 0) with the $1,234.50 display form.
WITH fetches AS (
  SELECT endpoint, page_no, body::JSON AS doc FROM landed_pages
  WHERE endpoint = 'expense/payments' AND status_code = 200 AND json_valid(body)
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
), payments AS (
  SELECT page_no, position,
    coalesce(json_extract_string(rec, '$.id'), json_extract_string(rec, '$.uuid')) AS payment_id,
    json_extract_string(rec, '$.billId') AS bill_id,
    CASE upper(nullif(trim(json_extract_string(rec, '$.status')), ''))
      WHEN 'PAID' THEN 'COMPLETED' WHEN 'ERROR' THEN 'FAILED' WHEN 'IN_PROGRESS' THEN 'PROCESSING' WHEN 'CANCELED' THEN 'CANCELLED'
      ELSE coalesce(upper(nullif(trim(json_extract_string(rec, '$.status')), '')), 'PENDING') END AS status,
    CASE WHEN upper(nullif(trim(json_extract_string(rec, '$.paymentMethod')), '')) IN ('CARD', 'VIRTUAL_CARD') THEN 'CARD_ACCOUNT'
      ELSE coalesce(upper(nullif(trim(json_extract_string(rec, '$.paymentMethod')), '')), 'CHECK') END AS method,
    CASE WHEN upper(nullif(trim(json_extract_string(rec, '$.fundingAccount.type')), '')) IN ('CARD', 'VIRTUAL_CARD') THEN 'CARD_ACCOUNT'
      ELSE coalesce(upper(nullif(trim(json_extract_string(rec, '$.fundingAccount.type')), '')), 'BANK_ACCOUNT') END AS account_type,
    coalesce(TRY_CAST(trim(json_extract_string(rec, '$.amount')) AS DECIMAL(18,2)), 0.00::DECIMAL(18,2)) AS amount,
    CASE WHEN regexp_matches(json_extract_string(rec, '$.processDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(json_extract_string(rec, '$.processDate'), '%Y-%m-%d')::DATE END AS process_date
  FROM records
)
SELECT payment_id, amount, CASE WHEN amount < 0 THEN '-$' ELSE '$' END || format('{:,.2f}', abs(amount)) AS display FROM payments
