SELECT CAST(created_at AS DATE) AS day, event_type, COUNT(*) AS events,
  COUNT(DISTINCT CASE WHEN session_id NOT IN ('', 'undefined') THEN session_id END) AS sessions,
  COUNT(DISTINCT CASE WHEN user_id NOT IN ('', 'undefined') THEN user_id END) AS users
FROM collected_events GROUP BY ALL
