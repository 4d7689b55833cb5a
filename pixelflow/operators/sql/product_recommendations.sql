WITH i AS (
  SELECT e.user_id, json_extract_string(it.value, '$.sku') AS sku
  FROM (SELECT * FROM enriched_history WHERE event_type IN ('add_to_cart', 'purchase') AND user_id NOT IN ('', 'undefined')) e,
       json_each(e.payload, '$.ecommerce.items') it
  WHERE json_type(e.payload, '$.ecommerce.items') = 'ARRAY' AND json_type(it.value) = 'OBJECT'
    AND json_type(it.value, '$.sku') NOT IN ('OBJECT', 'ARRAY', 'NULL')),
u AS (SELECT DISTINCT user_id, sku FROM i),
n AS (SELECT sku, COUNT(*) AS n FROM u GROUP BY sku),
s AS (
  SELECT p.a, p.b, p.together / sqrt(x.n * y.n) AS similarity
  FROM (SELECT x.sku AS a, y.sku AS b, COUNT(*) AS together FROM u x JOIN u y ON x.user_id = y.user_id AND x.sku <> y.sku GROUP BY 1, 2) p
  JOIN n x ON x.sku = p.a JOIN n y ON y.sku = p.b),
c AS (
  SELECT u.user_id, s.b AS sku, CAST(round(CAST(SUM(s.similarity) AS DECIMAL(38, 12)), 6) AS DOUBLE) AS score
  FROM u JOIN s ON s.a = u.sku GROUP BY u.user_id, s.b)
SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, sku) AS INTEGER) AS rank, sku, score
FROM c ANTI JOIN u USING (user_id, sku)
QUALIFY rank <= 10
