-- The next vendors: those that the latest file record calls inactive archived, then the vendor plan applied.  No update
-- changes a status, and of several updates of one vendor the last record's counts.
WITH fetches AS (
  SELECT endpoint, page_no, body::JSON AS doc FROM landed_pages
  WHERE endpoint = 'expense/vendors' AND status_code = 200 AND json_valid(body)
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
), t AS (
  SELECT page_no, position, record_id AS target_id,
    nullif(trim(json_extract_string(rec, '$.externalId')), '') AS t_ext,
    lower(nullif(trim(json_extract_string(rec, '$.name')), '')) AS t_name_key,
    nullif(trim(json_extract_string(rec, '$.name')), '') AS t_name,
    lower(nullif(trim(json_extract_string(rec, '$.email')), '')) AS t_email,
    coalesce(lower(nullif(trim(json_extract_string(rec, '$.status')), '')), 'active') AS t_status,
    coalesce(upper(nullif(trim(json_extract_string(rec, '$.paymentMethod')), '')), 'ACH') AS t_method
  FROM records
), ext_map AS (
  SELECT t_ext AS k, arg_max_null(target_id, (page_no, position)) AS id FROM t WHERE t_ext IS NOT NULL GROUP BY 1
), name_map AS (
  SELECT t_name_key AS k, arg_max_null(target_id, (page_no, position)) AS id FROM t WHERE t_name_key IS NOT NULL GROUP BY 1
), latest AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY page_no DESC, position DESC) = 1
), v AS (
  SELECT row_no, nullif(trim(external_id), '') AS ext, nullif(trim(name), '') AS name, lower(nullif(trim(email), '')) AS email,
    coalesce(lower(nullif(trim(status), '')), 'active') AS status, coalesce(upper(nullif(trim(payment_method), '')), 'ACH') AS method
  FROM vendor_feed
), k AS (
  SELECT *, coalesce(ext, lower(name)) AS skey FROM v
), w AS (
  SELECT k.*, CASE WHEN skey IS NOT NULL THEN max(row_no) OVER (PARTITION BY skey) END AS winner FROM k
), m AS (
  SELECT w.*, em.id AS id1, nm.id AS id2, coalesce(em.id, nm.id) AS matched
  FROM w LEFT JOIN ext_map em ON em.k = w.ext LEFT JOIN name_map nm ON nm.k = lower(w.name)
), x AS (
  SELECT m.*, winner IS NOT NULL AND row_no <> winner AS dup,
    l.t_name, l.t_email, l.t_status, l.t_method
  FROM m LEFT JOIN latest l ON l.target_id = m.matched
), y AS (
  SELECT *,
    CASE WHEN dup THEN 'skip' WHEN name IS NULL THEN 'error' WHEN matched IS NULL THEN 'create'
         WHEN name IS NOT DISTINCT FROM t_name AND email IS NOT DISTINCT FROM t_email AND status IS NOT DISTINCT FROM t_status
              AND method IS NOT DISTINCT FROM t_method THEN 'skip'
         ELSE 'update' END AS action,
    CASE WHEN dup THEN 'duplicate' WHEN name IS NULL THEN 'missing_name' END AS reason,
    CASE WHEN NOT dup AND name IS NOT NULL THEN matched END AS target_id
  FROM x
)
, archived AS (
  SELECT DISTINCT matched AS id FROM m WHERE row_no = winner AND status = 'inactive' AND matched IS NOT NULL
), cur AS (
  SELECT record_id AS id, json_extract_string(rec, '$.externalId') AS ext, json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.email') AS email,
    json_extract_string(rec, '$.paymentMethod') AS method, TRY_CAST(json_extract_string(rec, '$.paymentTermDays') AS INT) AS terms,
    coalesce(lower(nullif(trim(json_extract_string(rec, '$.status')), '')), 'active') AS status
  FROM records WHERE record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY page_no DESC, position DESC) = 1
), planned AS (
  SELECT y.*, coalesce(f.payment_term_days, 30) AS terms FROM y JOIN vendor_feed f USING (row_no)
), upd AS (
  SELECT * FROM planned WHERE action = 'update' QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY row_no DESC) = 1
), after AS (
  SELECT c.id, coalesce(u.ext, c.ext) AS ext, coalesce(u.name, c.name) AS name, coalesce(u.email, c.email) AS email,
    coalesce(u.method, c.method) AS method, coalesce(u.terms, c.terms) AS terms,
    CASE WHEN a.id IS NOT NULL THEN 'archived' ELSE c.status END AS status,
    CASE WHEN a.id IS NOT NULL THEN 'archived' WHEN u.row_no IS NOT NULL THEN 'updated' ELSE 'kept' END AS change
  FROM cur c LEFT JOIN archived a ON a.id = c.id LEFT JOIN upd u ON u.target_id = c.id
  UNION ALL
  SELECT 'ven_' || substr(sha256(skey), 1, 20), ext, name, email, method, terms, 'active', 'created' FROM planned WHERE action = 'create'
)
SELECT id, CASE WHEN trim(ext) <> '' THEN ext END, CASE WHEN trim(name) <> '' THEN name END, CASE WHEN trim(email) <> '' THEN email END,
  CASE WHEN trim(method) <> '' THEN method END, terms, status, change
FROM after
