WITH removed AS (
    FROM subscriptions s
    WHERE EXISTS (
            FROM user_changes c
            WHERE c.user_id = s.user_id AND c.plan_id = s.plan_id AND c.changed_at = s.started_at)
        AND EXISTS (FROM subscriptions o WHERE o.user_id = s.user_id AND o.started_at < s.started_at)
),
remaining AS (FROM subscriptions ANTI JOIN removed USING (subscription_id)),
examined AS (
    SELECT *,
        EXISTS (FROM removed r WHERE r.user_id = s.user_id AND r.started_at = s.ended_at) AS mended,
        (SELECT min(o.started_at) FROM remaining o WHERE o.user_id = s.user_id AND o.started_at > s.started_at)
            AS next_start
    FROM remaining s
)
SELECT subscription_id, user_id, plan_id, started_at, if(mended, next_start, ended_at) AS ended_at,
    if(mended AND next_start ISNULL, 'active', status) AS status, mended
FROM examined
