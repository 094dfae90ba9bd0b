SELECT user_id, session_id, min(started_at) AS first_play, max(started_at) AS last_play, count(*) AS plays,
    count(*) FILTER (completed) AS completed_plays, count(DISTINCT content_id) AS distinct_items,
    sum(minutes_played)::DECIMAL(20, 2) AS minutes, arg_min(plan_code, started_at) AS first_tier,
    count(DISTINCT plan_code) AS tiers
FROM plays GROUP BY ALL
