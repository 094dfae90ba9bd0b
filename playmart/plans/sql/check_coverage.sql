SELECT event_id, started_at, user_sk
FROM audit_fact JOIN audit_dim_user USING (user_sk)
WHERE NOT (valid_from <= started_at AND started_at < coalesce(valid_to, 'infinity'))
