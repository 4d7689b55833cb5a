WITH s AS (SELECT session_id, MIN(created_at) AS start,
    bool_or(event_type = 'add_to_cart') AS c, bool_or(event_type = 'checkout') AS k, bool_or(event_type = 'purchase') AS p
  FROM enriched_history WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT CAST(start AS DATE) AS day, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE c) AS with_cart,
       COUNT(*) FILTER (WHERE k) AS with_checkout, COUNT(*) FILTER (WHERE p) AS with_purchase,
       CAST(COUNT(*) FILTER (WHERE p) AS DOUBLE) / COUNT(*) AS purchase_rate
FROM s GROUP BY day
