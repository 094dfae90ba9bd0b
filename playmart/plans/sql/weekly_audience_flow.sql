WITH grid AS (
    SELECT user_id, min(week_start) AS first_week, DATE '2024-01-01' + 7 * unnest(range(17))::INT AS monday
    FROM user_weeks GROUP BY user_id
),
states AS (
    SELECT monday, first_week, w.user_id NOTNULL AS active,
        lag(active, 1, false) OVER (PARTITION BY g.user_id ORDER BY monday) AS was_active
    FROM grid g LEFT JOIN user_weeks w ON w.user_id = g.user_id AND week_start = monday
)
SELECT monday AS week_start, count(*) FILTER (active) AS listeners,
    count(*) FILTER (monday = first_week) AS first_time, count(*) FILTER (active AND was_active) AS retained,
    count(*) FILTER (active AND NOT was_active AND monday > first_week) AS returned,
    count(*) FILTER (was_active AND NOT active) AS lost
FROM states WHERE active OR was_active GROUP BY ALL
