WITH periods AS (
    SELECT 'subscription' AS origin, subscription_id AS origin_id, user_id, plan_id, started_at, ended_at, status
    FROM subscriptions
    UNION ALL
    SELECT 'change', change_id, user_id, plan_id, changed_at, NULL, 'active' FROM booked_changes
),
closings AS (
    SELECT *, (
        SELECT min(changed_at) FROM booked_changes c
        WHERE c.user_id = p.user_id AND c.changed_at > p.started_at AND p.ended_at ISNULL
    ) AS closed_at
    FROM periods p
)
SELECT origin, origin_id, user_id, plan_id, started_at, coalesce(closed_at, ended_at) AS ended_at,
    if(closed_at NOTNULL, 'expired', status) AS status
FROM closings
