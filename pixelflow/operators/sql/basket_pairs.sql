WITH i AS (SELECT e.raw_event_id, CAST(it.key AS INTEGER) AS position, e.event_type, e.user_id,
         CASE WHEN json_type(it.value) = 'OBJECT' THEN CASE WHEN json_type(it.value, '$.sku') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(it.value, '$.sku') END END AS sku,
         CASE WHEN json_type(it.value) = 'OBJECT' THEN CASE WHEN json_type(it.value, '$.name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(it.value, '$.name') END END AS name,
         CASE WHEN json_type(it.value) = 'OBJECT' THEN CASE WHEN json_type(it.value, '$.category') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(it.value, '$.category') END END AS category,
         CASE WHEN json_type(it.value, '$.price') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(json_extract_string(it.value, '$.price') AS DECIMAL(38, 6)) END AS price
  FROM (SELECT * FROM enriched_history WHERE event_type = 'purchase') e, json_each(e.payload, '$.ecommerce.items') it
  WHERE json_type(e.payload, '$.ecommerce.items') = 'ARRAY'),
b AS (SELECT DISTINCT raw_event_id, sku FROM i WHERE sku IS NOT NULL),
n AS (SELECT COUNT(DISTINCT raw_event_id) AS baskets FROM b)
SELECT x.sku AS sku_a, y.sku AS sku_b, COUNT(*) AS together, CAST(COUNT(*) AS DOUBLE) / ANY_VALUE(n.baskets) AS support
FROM b x JOIN b y ON x.raw_event_id = y.raw_event_id AND x.sku < y.sku, n
GROUP BY x.sku, y.sku HAVING COUNT(*) >= 2
