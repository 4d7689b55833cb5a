SELECT p.id, p.email, p.loyalty_status, p.file_pos FROM crm_profiles p
WHERE NOT EXISTS (SELECT 1 FROM enriched_history e WHERE e.user_id = p.id)
