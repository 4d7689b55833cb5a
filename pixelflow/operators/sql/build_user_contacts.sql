WITH u AS (SELECT l.user_id, l.user_email, l.loyalty_status, l.country, c.salutation, c.phone,
   TIMESTAMP '2025-07-01 06:00:00' AS updated_at
  FROM (SELECT user_id, arg_max_null(user_email, (enriched_at, id)) AS user_email,
  arg_max_null(loyalty_status, (enriched_at, id)) AS loyalty_status, arg_max_null(country, (enriched_at, id)) AS country
  FROM enriched_history WHERE user_id IS NOT NULL GROUP BY user_id) l LEFT JOIN (SELECT id AS user_id, NULLIF(regexp_replace(regexp_replace(arg_max_null(salutation, file_pos), '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '') AS salutation, NULLIF(regexp_replace(regexp_replace(arg_max_null(phone, file_pos), '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '') AS phone
  FROM contact_details WHERE id IS NOT NULL GROUP BY id) c ON c.user_id = l.user_id)
SELECT * FROM u
UNION ALL
SELECT p.user_id, p.user_email, p.loyalty_status, p.country, p.salutation, p.phone, p.updated_at
FROM user_contacts_prior p WHERE p.user_id NOT IN (SELECT user_id FROM u)
