WITH fact_rules AS (
    SELECT
        count(*) FILTER (
            started_at ISNULL OR event_id ISNULL OR user_sk ISNULL OR content_sk ISNULL OR date_key ISNULL
            OR minutes_played ISNULL OR play_count ISNULL OR completed_plays ISNULL) AS not_null,
        count(*) FILTER (copies > 1 AND event_id NOTNULL AND started_at NOTNULL) AS primary_key,
        count(user_sk) FILTER (user_sk NOT IN (SELECT user_sk FROM audit_dim_user)) AS user_key,
        count(content_sk) FILTER (content_sk NOT IN (SELECT content_id FROM content_items)) AS content_key,
        count(device_sk) FILTER (device_sk NOT IN (SELECT device_id FROM devices)) AS device_key,
        count(date_key) FILTER (date_key NOT IN (SELECT date_key FROM calendar)) AS date_key,
        count(*) FILTER (started_at < '2024-01-01' OR started_at >= '2024-05-01') AS month_range
    FROM (SELECT *, count(*) OVER (PARTITION BY event_id, started_at) AS copies FROM audit_fact)
),
user_rules AS (
    SELECT count(*) FILTER (copies > 1) AS version_key, count(*) FILTER (valid_to <= valid_from) AS "interval",
        count(*) FILTER (length(country) > 2 OR length(plan_code) > 30) AS length
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, valid_from) AS copies FROM audit_dim_user)
)
SELECT *, max(violations) OVER (PARTITION BY table_name) = 0 AS table_accepted
FROM (
    SELECT 'audit_fact' AS table_name, * FROM (UNPIVOT fact_rules ON * INTO NAME rule VALUE violations)
    UNION ALL
    SELECT 'audit_dim_user', * FROM (UNPIVOT user_rules ON * INTO NAME rule VALUE violations)
)
