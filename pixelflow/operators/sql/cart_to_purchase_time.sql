WITH a AS (SELECT user_id, session_id, MIN(created_at) AS first_add FROM enriched_history
    WHERE event_type = 'add_to_cart' GROUP BY user_id, session_id),
b AS (SELECT a.user_id, a.session_id, a.first_add, MIN(e.created_at) AS first_purchase
  FROM a JOIN enriched_history e ON e.event_type = 'purchase' AND e.user_id IS NOT DISTINCT FROM a.user_id
   AND e.session_id IS NOT DISTINCT FROM a.session_id AND e.created_at >= a.first_add
  GROUP BY a.user_id, a.session_id, a.first_add)
SELECT user_id, session_id, first_add, first_purchase, CAST(date_diff('second', first_add, first_purchase) AS BIGINT) AS seconds FROM b
