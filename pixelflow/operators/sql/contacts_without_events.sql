SELECT id, COUNT(*) AS records, MAX(file_pos) AS last_pos FROM contact_details c
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM enriched_history e WHERE e.user_id = c.id) GROUP BY id
