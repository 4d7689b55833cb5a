SELECT loyalty_status, event_type, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM enriched_history GROUP BY loyalty_status, event_type
