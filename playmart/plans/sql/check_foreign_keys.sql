FROM (
    SELECT event_id,
        (user_sk IN (SELECT user_sk FROM audit_dim_user)) IS NOT TRUE AS missing_user,
        (content_sk IN (SELECT content_id FROM content_items)) IS NOT TRUE AS missing_content,
        (date_key IN (SELECT date_key FROM calendar)) IS NOT TRUE AS missing_date
    FROM audit_fact
)
WHERE missing_user OR missing_content OR missing_date
