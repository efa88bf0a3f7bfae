-- Fields that differ between a planned vendor record and the expense-system vendor it matched, both sides normalized alike.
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
, desired AS (
  SELECT row_no,
    CAST(nullif(trim(name), '') AS VARCHAR) AS name,
    CAST(nullif(trim(short_name), '') AS VARCHAR) AS short_name,
    CAST(lower(nullif(trim(email), '')) AS VARCHAR) AS email,
    CAST(nullif(trim(phone), '') AS VARCHAR) AS phone,
    CAST(coalesce(upper(nullif(trim(payment_method), '')), 'ACH') AS VARCHAR) AS payment_method,
    CAST(coalesce(payment_term_days, 30) AS VARCHAR) AS payment_term_days,
    CAST(coalesce(nullif(trim(address_line1), ''), nullif(trim(address.line1), '')) AS VARCHAR) AS address_line1,
    CAST(nullif(trim(address.line2), '') AS VARCHAR) AS address_line2,
    CAST(coalesce(nullif(trim(address_city), ''), nullif(trim(address.city), '')) AS VARCHAR) AS address_city,
    CAST(coalesce(nullif(trim(address_state), ''), nullif(trim(address.state), '')) AS VARCHAR) AS address_state,
    CAST(coalesce(nullif(trim(address_zip), ''), nullif(trim(address.zip), '')) AS VARCHAR) AS address_zip,
    CAST(coalesce(nullif(trim(address.country), ''), 'US') AS VARCHAR) AS address_country
  FROM vendor_feed
), current AS (
  SELECT record_id AS target_id,
    CAST(nullif(trim(json_extract_string(rec, '$.name')), '') AS VARCHAR) AS name,
    CAST(nullif(trim(json_extract_string(rec, '$.shortName')), '') AS VARCHAR) AS short_name,
    CAST(lower(nullif(trim(json_extract_string(rec, '$.email')), '')) AS VARCHAR) AS email,
    CAST(nullif(trim(json_extract_string(rec, '$.phone')), '') AS VARCHAR) AS phone,
    CAST(coalesce(upper(nullif(trim(json_extract_string(rec, '$.paymentMethod')), '')), 'ACH') AS VARCHAR) AS payment_method,
    CAST(coalesce(TRY_CAST(json_extract_string(rec, '$.paymentTermDays') AS INT), 30) AS VARCHAR) AS payment_term_days,
    CAST(nullif(trim(json_extract_string(rec, '$.address.line1')), '') AS VARCHAR) AS address_line1,
    CAST(nullif(trim(json_extract_string(rec, '$.address.line2')), '') AS VARCHAR) AS address_line2,
    CAST(nullif(trim(json_extract_string(rec, '$.address.city')), '') AS VARCHAR) AS address_city,
    CAST(nullif(trim(json_extract_string(rec, '$.address.state')), '') AS VARCHAR) AS address_state,
    CAST(nullif(trim(json_extract_string(rec, '$.address.zip')), '') AS VARCHAR) AS address_zip,
    CAST(coalesce(nullif(trim(json_extract_string(rec, '$.address.country')), ''), 'US') AS VARCHAR) AS address_country
  FROM records WHERE record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY page_no DESC, position DESC) = 1
)
SELECT y.row_no, y.target_id, f.field, f.old, f.new
FROM y JOIN desired d ON d.row_no = y.row_no JOIN current c ON c.target_id = y.target_id,
LATERAL (VALUES
    ('name', c.name, d.name),
    ('short_name', c.short_name, d.short_name),
    ('email', c.email, d.email),
    ('phone', c.phone, d.phone),
    ('payment_method', c.payment_method, d.payment_method),
    ('payment_term_days', c.payment_term_days, d.payment_term_days),
    ('address.line1', c.address_line1, d.address_line1),
    ('address.line2', c.address_line2, d.address_line2),
    ('address.city', c.address_city, d.address_city),
    ('address.state', c.address_state, d.address_state),
    ('address.zip', c.address_zip, d.address_zip),
    ('address.country', c.address_country, d.address_country)
) AS f(field, old, new)
WHERE y.target_id IS NOT NULL AND f.old IS DISTINCT FROM f.new
