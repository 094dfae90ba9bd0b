WITH grid AS (SELECT user_id, DATE '2024-01-01' + 7 * unnest(range(17))::INT AS week_start FROM payers),
filled AS (
    SELECT user_id, week_start, coalesce(minutes, 0) AS listened, lag(coalesce(minutes, 0)) OVER w AS earlier
    FROM grid LEFT JOIN user_weeks USING (user_id, week_start)
    WINDOW w AS (PARTITION BY user_id ORDER BY week_start)
),
runs AS (
    SELECT *, count(*) FILTER (listened >= earlier) OVER (PARTITION BY user_id ORDER BY week_start) AS run
    FROM filled
)
SELECT user_id, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS weeks_declined,
    arg_min(earlier, week_start) AS minutes_before, arg_max(listened, week_start) AS minutes_last,
    max(week_start) = '2024-04-22' AS ongoing
FROM runs WHERE listened < earlier
GROUP BY user_id, run HAVING count(*) >= 3
