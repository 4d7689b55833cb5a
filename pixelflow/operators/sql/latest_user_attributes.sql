SELECT user_id, arg_max_null(user_email, (enriched_at, id)) AS user_email,
  arg_max_null(loyalty_status, (enriched_at, id)) AS loyalty_status, arg_max_null(country, (enriched_at, id)) AS country,
  arg_max_null(id, (enriched_at, id)) AS latest_id
FROM enriched_history WHERE user_id IS NOT NULL GROUP BY user_id
