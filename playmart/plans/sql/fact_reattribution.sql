WITH revised AS (
    SELECT m.*, coalesce(user_sk, (SELECT count(*) FROM versions)
        + row_number() OVER (PARTITION BY user_sk ORDER BY user_id, valid_from)) AS user_sk
    FROM $user_history_merge m LEFT JOIN versions USING (user_id, valid_from)
)
SELECT event_id, started_at, p.user_id, minutes_played,
    p.user_sk AS user_sk_before, p.plan_code AS plan_before, p.monthly_price AS price_before,
    r.user_sk AS user_sk_after, r.plan_code AS plan_after, r.monthly_price AS price_after
FROM plays p ASOF JOIN revised r ON p.user_id = r.user_id AND p.started_at >= r.valid_from
WHERE (p.user_sk, p.plan_code, p.monthly_price) <> (r.user_sk, r.plan_code, r.monthly_price)
