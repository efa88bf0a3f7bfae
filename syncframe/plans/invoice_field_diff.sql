-- Fields that differ between a planned invoice record and the bill it matched: due date, PO number, total beyond 0.01.
WITH vfetches AS (
  SELECT endpoint, page_no, body::JSON AS doc FROM landed_pages
  WHERE endpoint = 'expense/vendors' AND status_code = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY endpoint, page_no ORDER BY fetched_at DESC, row_no DESC) = 1
), vpages AS (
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
  FROM vfetches
), vpositions AS (
  SELECT endpoint, page_no, recs, unnest(generate_series(0, json_array_length(recs)::BIGINT - 1)) AS position FROM vpages
), vrecords AS (
  SELECT endpoint, page_no, position, json_extract(recs, '$[' || position || ']') AS rec,
         coalesce(json_extract_string(recs, '$[' || position || '].id'), json_extract_string(recs, '$[' || position || '].uuid')) AS record_id
  FROM vpositions
), fetches AS (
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
), vmap AS (
  SELECT json_extract_string(rec, '$.externalId') AS external_id, arg_max_null(record_id, (page_no, position)) AS target_vendor_id
  FROM vrecords WHERE trim(json_extract_string(rec, '$.externalId')) <> '' AND record_id IS NOT NULL GROUP BY 1
), b AS (
  SELECT page_no, position, record_id AS bill_id, json_extract_string(rec, '$.vendorId') AS vendor_id,
    json_extract_string(rec, '$.externalId') AS external_id, json_extract_string(rec, '$.invoice.number') AS number,
    coalesce(CASE WHEN regexp_matches(json_extract_string(rec, '$.invoice.date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(json_extract_string(rec, '$.invoice.date'), '%Y-%m-%d')::DATE END, DATE '2025-12-31') AS inv_date,
    CASE WHEN regexp_matches(json_extract_string(rec, '$.dueDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(json_extract_string(rec, '$.dueDate'), '%Y-%m-%d')::DATE END AS due_text,
    TRY_CAST(trim(json_extract_string(rec, '$.totalAmount')) AS DECIMAL(18,2)) AS total_amount,
    coalesce(lower(nullif(trim(json_extract_string(rec, '$.status')), '')), 'open') AS status
  FROM records WHERE record_id IS NOT NULL
), ext_map AS (
  SELECT nullif(trim(external_id), '') AS ext, vendor_id, arg_max_null(bill_id, (page_no, position)) AS id
  FROM b WHERE nullif(trim(external_id), '') IS NOT NULL GROUP BY ALL
), num_map AS (
  SELECT lower(nullif(trim(number), '')) AS num, vendor_id, arg_max_null(bill_id, (page_no, position)) AS id
  FROM b WHERE nullif(trim(number), '') IS NOT NULL GROUP BY ALL
), latest AS (
  SELECT bill_id, nullif(trim(number), '') AS t_number, vendor_id AS t_vendor, CASE WHEN total_amount <> 0 THEN total_amount END AS t_total,
    coalesce(due_text, (inv_date + INTERVAL 30 DAY)::DATE) AS t_due, status AS t_status
  FROM b QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY page_no DESC, position DESC) = 1
), i AS (
  SELECT f.row_no, nullif(trim(f.invoice_number), '') AS number, CASE WHEN trim(f.po_number) <> '' THEN f.po_number END AS po, coalesce(m.target_vendor_id, f.vendor_id) AS vendor_target_id,
    CASE WHEN regexp_matches(f.invoice_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(f.invoice_date, '%Y-%m-%d')::DATE END AS inv,
    CASE WHEN regexp_matches(f.due_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(f.due_date, '%Y-%m-%d')::DATE END AS due_parsed, f.payment_term_days, f.total_amount, f.line_items
  FROM invoice_feed f LEFT JOIN vmap m ON m.external_id = f.vendor_id
), j AS (
  SELECT *,
    coalesce(total_amount, (SELECT coalesce(sum(x.amount), 0) FROM (SELECT unnest(coalesce(line_items, [])) AS x)))::DECIMAL(18,2) AS total,
    coalesce(due_parsed, (inv + to_days(coalesce(payment_term_days, 30)))::DATE) AS due,
    coalesce(len(line_items), 0) AS n_lines,
    coalesce(len(list_filter(coalesce(line_items, []), lambda l: l.amount IS NULL OR l.amount <= 0)), 0) AS bad_lines
  FROM i
), v AS (
  SELECT *, coalesce(number IS NULL OR trim(coalesce(vendor_target_id, '')) = '' OR inv IS NULL OR n_lines = 0 OR bad_lines > 0
                     OR total <= 0 OR due < inv, true) AS invalid
  FROM j
), d AS (
  SELECT *, CASE WHEN NOT invalid THEN max(row_no) OVER (PARTITION BY CASE WHEN NOT invalid THEN lower(number) END,
                                                                 CASE WHEN NOT invalid THEN vendor_target_id END) END AS winner
  FROM v
), m AS (
  SELECT d.*, coalesce(CASE WHEN NOT invalid THEN em.id END, CASE WHEN NOT invalid THEN nm.id END) AS matched
  FROM d
  LEFT JOIN ext_map em ON em.ext = d.number AND em.vendor_id = d.vendor_target_id
  LEFT JOIN num_map nm ON nm.num = lower(d.number) AND nm.vendor_id = d.vendor_target_id
), x AS (
  SELECT m.*, NOT invalid AND row_no <> winner AS dup, l.*
  FROM m LEFT JOIN latest l ON l.bill_id = m.matched
), y AS (
  SELECT *,
    number IS NOT DISTINCT FROM t_number AND vendor_target_id IS NOT DISTINCT FROM t_vendor
      AND total IS NOT DISTINCT FROM t_total AND due IS NOT DISTINCT FROM t_due AS same
  FROM x
)
, bl AS (
  SELECT bill_id, page_no, position,
    coalesce(sum(TRY_CAST(json_extract_string(l, '$.amount') AS DECIMAL(18,2))), 0)::DECIMAL(18,2) AS line_sum
  FROM (SELECT record_id AS bill_id, page_no, position, unnest(coalesce(json_extract(rec, '$.billLineItems[*]'), [])) AS l FROM records)
  GROUP BY ALL
), cur AS (
  SELECT b.bill_id, coalesce(b.due_text, (b.inv_date + INTERVAL 30 DAY)::DATE) AS t_due,
    CASE WHEN trim(json_extract_string(r.rec, '$.poNumber')) <> '' THEN json_extract_string(r.rec, '$.poNumber') END AS t_po,
    coalesce(CASE WHEN b.total_amount <> 0 THEN b.total_amount END, coalesce(bl.line_sum, 0.00::DECIMAL(18,2))) AS t_calc
  FROM b JOIN records r ON r.page_no = b.page_no AND r.position = b.position
  LEFT JOIN bl ON bl.page_no = b.page_no AND bl.position = b.position
  QUALIFY row_number() OVER (PARTITION BY b.bill_id ORDER BY b.page_no DESC, b.position DESC) = 1
), planned AS (
  SELECT row_no, CASE WHEN NOT invalid AND NOT dup THEN matched END AS target_id, due, po, total FROM y
)
SELECT p.row_no, p.target_id, f.field, f.old, f.new
FROM planned p JOIN cur c ON c.bill_id = p.target_id,
LATERAL (VALUES
  ('due_date', strftime(c.t_due, '%Y-%m-%d'), strftime(p.due, '%Y-%m-%d'), p.due IS DISTINCT FROM c.t_due),
  ('po_number', c.t_po, p.po, p.po IS DISTINCT FROM c.t_po),
  ('total_amount', CAST(c.t_calc AS VARCHAR), CAST(p.total AS VARCHAR), abs(p.total - c.t_calc) > 0.01)
) AS f(field, old, new, differs)
WHERE f.differs
