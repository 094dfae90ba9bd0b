WITH totals AS (
    SELECT plan_code, last_day(full_date) AS month_end, count(DISTINCT user_id) AS subscribers,
        count(*) AS subscriber_days, (sum(monthly_price) * 100)::BIGINT AS cents
    FROM calendar JOIN versions ON valid_from <= full_date AND full_date < coalesce(valid_to, 'infinity')
    GROUP BY ALL
)
SELECT plan_code, year(month_end)::INT AS year, month(month_end)::INT AS month, subscribers, subscriber_days,
    ((2 * cents + day(month_end)) // (2 * day(month_end)) * 0.01)::DECIMAL(20, 2) AS revenue
FROM totals
