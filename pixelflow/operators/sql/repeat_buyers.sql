WITH o AS (SELECT user_id, created_at, NULLIF(CASE WHEN json_type(payload, '$.ecommerce.transaction_id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(payload, '$.ecommerce.transaction_id') END, '') AS oid FROM enriched_history
   WHERE event_type = 'purchase' AND user_id IS NOT NULL)
SELECT user_id, COUNT(DISTINCT oid) AS orders, MIN(created_at) AS first_order, MAX(created_at) AS last_order
FROM o WHERE oid IS NOT NULL GROUP BY user_id HAVING COUNT(DISTINCT oid) >= 2
