SELECT user_id, count(*) AS active_weeks, count(*) FILTER (minutes < previous_minutes) AS weeks_declined,
    max(week_start) AS last_week, arg_max(minutes, week_start) AS last_minutes,
    user_id IN (SELECT user_id FROM declining) AS flagged
FROM user_weeks SEMI JOIN payers USING (user_id)
GROUP BY user_id
