WITH i AS (SELECT e.raw_event_id, CAST(it.key AS INTEGER) AS position, e.event_type, e.user_id,
         CASE WHEN json_type(it.value) = 'OBJECT' THEN CASE WHEN json_type(it.value, '$.sku') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(it.value, '$.sku') END END AS sku,
         CASE WHEN json_type(it.value) = 'OBJECT' THEN CASE WHEN json_type(it.value, '$.name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(it.value, '$.name') END END AS name,
         CASE WHEN json_type(it.value) = 'OBJECT' THEN CASE WHEN json_type(it.value, '$.category') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(it.value, '$.category') END END AS category,
         CASE WHEN json_type(it.value, '$.price') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(json_extract_string(it.value, '$.price') AS DECIMAL(38, 6)) END AS price
  FROM (SELECT * FROM enriched_history WHERE event_type IN ('add_to_cart', 'purchase')) e, json_each(e.payload, '$.ecommerce.items') it
  WHERE json_type(e.payload, '$.ecommerce.items') = 'ARRAY')
SELECT category, COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_lines,
  CAST(COALESCE(SUM(price) FILTER (WHERE event_type = 'add_to_cart'), 0) AS DECIMAL(38, 6)) AS cart_value,
  COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchase_lines,
  CAST(COALESCE(SUM(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(38, 6)) AS purchase_value
FROM i GROUP BY category
