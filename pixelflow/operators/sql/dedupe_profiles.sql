SELECT id, arg_max_null(email, file_pos) AS email, arg_max_null(loyalty_status, file_pos) AS loyalty_status,
         arg_max_null(country, file_pos) AS country, max(file_pos) AS file_pos
  FROM crm_profiles WHERE id IS NOT NULL GROUP BY id
