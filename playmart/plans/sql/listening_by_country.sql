WITH moves AS (
    SELECT user_id, changed_at, arg_max(country, change_id) AS country
    FROM user_changes WHERE country NOTNULL GROUP BY ALL
),
located AS (
    SELECT p.user_id, plan_code, minutes_played, coalesce(m.country, p.country) AS country,
        coalesce((SELECT arg_max(l.country, l.changed_at) FROM moves l WHERE l.user_id = p.user_id), p.country)
            AS final_country
    FROM plays p ASOF LEFT JOIN moves m ON p.user_id = m.user_id AND p.started_at >= m.changed_at
)
SELECT country, plan_code, count(*) AS plays, count(DISTINCT user_id) AS listeners,
    sum(minutes_played)::DECIMAL(20, 2) AS minutes,
    sum(if(country IS DISTINCT FROM final_country, minutes_played, 0))::DECIMAL(20, 2) AS moved_minutes
FROM located GROUP BY ALL
