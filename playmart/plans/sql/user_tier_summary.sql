SELECT user_id, plan_code, min(started_at) AS first_play, max(started_at) AS last_play, count(*) AS plays,
    sum(minutes_played)::DECIMAL(20, 2) AS minutes
FROM plays GROUP BY ALL
