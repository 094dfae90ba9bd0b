SELECT plan_code,
    (sum(minutes_played) FILTER (side = 1))::DECIMAL(20, 2) AS minutes_point_in_time,
    (sum(minutes_played) FILTER (side = -1))::DECIMAL(20, 2) AS minutes_naive_current,
    sum(side * minutes_played)::DECIMAL(20, 2) AS difference
FROM (
    SELECT plan_code, minutes_played, 1 AS side FROM plays
    UNION ALL
    SELECT v.plan_code, minutes_played, -1 FROM plays JOIN versions v USING (user_id) WHERE is_current
)
GROUP BY ALL
