SELECT * FROM enriched_history ORDER BY enriched_at DESC, id DESC LIMIT 50
