SELECT user_id, sum(is_current::INT)::BIGINT AS current_rows
FROM audit_dim_user GROUP BY ALL HAVING current_rows <> 1
