SELECT user_id, u.plan_code, u.monthly_price,
    user_id IN (SELECT user_id FROM declining) AS declining,
    user_id IN (SELECT user_id FROM inactive) AS inactive,
    last_play, coalesce(minutes, 0)::DECIMAL(20, 2) AS minutes
FROM payers u
LEFT JOIN (
    SELECT user_id, max(started_at) AS last_play, sum(minutes_played) AS minutes FROM plays GROUP BY ALL
) USING (user_id)
WHERE user_id IN (SELECT user_id FROM declining UNION SELECT user_id FROM inactive)
