SELECT user_id, COUNT(*) AS events, COUNT(DISTINCT session_id) AS sessions,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       COUNT(DISTINCT CASE WHEN event_type = 'purchase' THEN NULLIF(CASE WHEN json_type(payload, '$.ecommerce.transaction_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.ecommerce.transaction_id') END, '') END) AS orders,
       CAST(COALESCE(SUM(CASE WHEN event_type = 'purchase' THEN CASE WHEN json_type(payload, '$.ecommerce.revenue') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(payload, '$.ecommerce.revenue') AS DECIMAL(38, 6)) END END), 0) AS DECIMAL(38, 6)) AS revenue,
       MIN(created_at) AS first_seen, MAX(created_at) AS last_seen,
       arg_max_null(loyalty_status, (enriched_at, id)) AS loyalty_status
FROM enriched_history WHERE user_id IS NOT NULL GROUP BY user_id
