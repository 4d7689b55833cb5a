WITH u AS (SELECT l.user_id, l.user_email, l.loyalty_status, l.country, c.salutation, c.phone,
   TIMESTAMP '2025-07-01 06:00:00' AS updated_at
  FROM (SELECT user_id, arg_max_null(user_email, (enriched_at, id)) AS user_email,
  arg_max_null(loyalty_status, (enriched_at, id)) AS loyalty_status, arg_max_null(country, (enriched_at, id)) AS country
  FROM enriched_history WHERE user_id IS NOT NULL GROUP BY user_id) l LEFT JOIN (SELECT id AS user_id, NULLIF(regexp_replace(regexp_replace(arg_max_null(salutation, file_pos), '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '') AS salutation, NULLIF(regexp_replace(regexp_replace(arg_max_null(phone, file_pos), '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '') AS phone
  FROM contact_details WHERE id IS NOT NULL GROUP BY id) c ON c.user_id = l.user_id),
j AS (SELECT COALESCE(u.user_id, p.user_id) AS user_id, u.user_id IS NOT NULL AS seen, p.user_id IS NOT NULL AS existed,
   (CASE WHEN u.user_email IS DISTINCT FROM p.user_email THEN 1 ELSE 0 END
  + CASE WHEN u.loyalty_status IS DISTINCT FROM p.loyalty_status THEN 1 ELSE 0 END
  + CASE WHEN u.country IS DISTINCT FROM p.country THEN 1 ELSE 0 END
  + CASE WHEN u.salutation IS DISTINCT FROM p.salutation THEN 1 ELSE 0 END
  + CASE WHEN u.phone IS DISTINCT FROM p.phone THEN 1 ELSE 0 END) AS d
  FROM u FULL OUTER JOIN user_contacts_prior p ON u.user_id = p.user_id)
SELECT user_id,
  CASE WHEN seen AND NOT existed THEN 'inserted' WHEN seen AND d > 0 THEN 'updated' WHEN seen THEN 'same' ELSE 'kept' END AS change,
  CAST(CASE WHEN seen AND existed THEN d ELSE 0 END AS INTEGER) AS changed_columns
FROM j
