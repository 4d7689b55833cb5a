SELECT * FROM collected_events ORDER BY created_at DESC, id DESC LIMIT 50
