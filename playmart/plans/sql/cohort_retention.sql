WITH member_weeks AS (
    SELECT user_id, date_trunc('week', signup_date)::DATE AS cohort_week, unnest(range(18))::INT AS week_number
    FROM app_users JOIN calendar ON signup_date = full_date
)
SELECT cohort_week, week_number, count(DISTINCT m.user_id) AS cohort_size,
    count(DISTINCT p.user_id) AS active_users,
    count(DISTINCT p.user_id) FILTER (plan_code <> 'free') AS paid_active_users,
    active_users / cohort_size AS retention
FROM member_weeks m
LEFT JOIN plays p ON p.user_id = m.user_id AND date_trunc('week', full_date) = cohort_week + 7 * week_number
WHERE cohort_week + 7 * week_number <= '2024-04-29'
GROUP BY cohort_week, week_number
