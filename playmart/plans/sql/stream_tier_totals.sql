SELECT full_date AS play_date, plan_code, count(*) AS plays, count(*) FILTER (completed) AS completed_plays,
    sum(minutes_played)::DECIMAL(20, 2) AS minutes
FROM plays GROUP BY ALL
