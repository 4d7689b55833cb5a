SELECT session_id, arg_max(user_id, id) FILTER (WHERE user_id IS NOT NULL) AS user_id,
  COUNT(DISTINCT user_id) AS users, COUNT(*) AS events, MIN(created_at) AS started, MAX(created_at) AS ended,
  COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS carts, COUNT(*) FILTER (WHERE event_type = 'checkout') AS checkouts,
  COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases, COUNT(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted
FROM enriched_history WHERE session_id IS NOT NULL GROUP BY session_id
