WITH billed_until AS (
    SELECT user_sk, ended_at
    FROM versions JOIN version_starts USING (user_id, valid_from) JOIN subscriptions USING (subscription_id)
)
SELECT plan_code, year(full_date)::INT AS year, month(full_date)::INT AS month, count(*) AS plays,
    count(*) FILTER (started_at >= ended_at) AS unbilled_plays, sum(minutes_played)::DECIMAL(20, 2) AS minutes,
    sum(if(started_at >= ended_at, minutes_played, 0))::DECIMAL(20, 2) AS unbilled_minutes,
    ((unbilled_minutes * 200000 + minutes * 100)::HUGEINT // nullif(minutes * 200, 0)::HUGEINT / 10)::DECIMAL(4, 1)
        AS pct_unbilled
FROM plays JOIN billed_until USING (user_sk)
WHERE plan_code <> 'free'
GROUP BY plan_code, year, month
