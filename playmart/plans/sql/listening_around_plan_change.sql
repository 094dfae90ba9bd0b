WITH switches AS (
    SELECT a.user_id, b.valid_from AS changed_at, a.plan_code AS from_plan, b.plan_code AS to_plan
    FROM versions a JOIN versions b ON a.user_id = b.user_id AND a.valid_to = b.valid_from
    WHERE from_plan <> to_plan AND changed_at >= '2024-01-15' AND changed_at < '2024-04-17'
)
SELECT s.*,
    count(*) FILTER (started_at < changed_at) AS plays_before,
    sum(if(started_at < changed_at, minutes_played, 0))::DECIMAL(20, 2) AS minutes_before,
    count(*) FILTER (started_at >= changed_at) AS plays_after,
    sum(if(started_at >= changed_at, minutes_played, 0))::DECIMAL(20, 2) AS minutes_after
FROM switches s
LEFT JOIN plays p ON p.user_id = s.user_id
    AND started_at >= changed_at - INTERVAL 14 DAY AND started_at < changed_at + INTERVAL 14 DAY
GROUP BY ALL
