SELECT id, event_type, NULLIF(session_id, 'undefined') AS session_id, NULLIF(user_id, 'undefined') AS user_id,
  payload, created_at FROM collected_events
