WITH r AS (SELECT COALESCE(NULLIF(user_id, ''), CASE WHEN json_type(payload, '$.user.id') = 'VARCHAR' THEN NULLIF(json_extract_string(payload, '$.user.id'), '') WHEN json_type(payload, '$.user.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') AND TRY_CAST(json_extract_string(payload, '$.user.id') AS DOUBLE) <> 0 THEN json_extract_string(payload, '$.user.id') END) AS uid, CASE WHEN json_type(payload, '$.ecommerce.revenue') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(payload, '$.ecommerce.revenue') AS DECIMAL(38, 6)) END AS revenue FROM collected_events WHERE event_type = 'purchase'),
p AS (SELECT id, arg_max_null(email, file_pos) AS email, arg_max_null(loyalty_status, file_pos) AS loyalty_status,
         arg_max_null(country, file_pos) AS country, max(file_pos) AS file_pos
  FROM crm_profiles WHERE id IS NOT NULL GROUP BY id),
t AS (SELECT NULLIF(p.loyalty_status, '') AS tier, r.revenue FROM r LEFT JOIN p ON p.id = r.uid),
g AS (SELECT tier, SUM(revenue) AS s FROM t GROUP BY tier)
SELECT COALESCE(tier, 'unknown') AS loyalty_status, CAST(ROUND(s, 2) AS DOUBLE) AS revenue FROM g ORDER BY revenue DESC NULLS LAST
