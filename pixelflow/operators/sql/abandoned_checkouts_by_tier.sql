SELECT loyalty_status, country, COUNT(DISTINCT session_id) AS sessions, COUNT(DISTINCT user_id) AS users,
       COUNT(*) AS checkouts
FROM enriched_history c
WHERE event_type = 'checkout' AND session_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM enriched_history p WHERE p.event_type = 'purchase' AND p.session_id = c.session_id)
GROUP BY loyalty_status, country
