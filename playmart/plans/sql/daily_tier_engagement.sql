WITH held AS (
    SELECT full_date, plan_code, count(*) AS subscribers
    FROM calendar JOIN versions ON valid_from <= full_date AND full_date < coalesce(valid_to, 'infinity')
    GROUP BY ALL
),
heard AS (
    SELECT full_date, plan_code, count(DISTINCT user_id) AS listeners, sum(minutes_played) AS minutes
    FROM plays GROUP BY ALL
)
SELECT full_date, plan_code, coalesce(subscribers, 0) AS subscribers, coalesce(listeners, 0) AS listeners,
    coalesce(minutes, 0)::DECIMAL(20, 2) AS minutes,
    coalesce(minutes, 0)::DOUBLE / held.subscribers AS minutes_per_subscriber
FROM held FULL JOIN heard USING (full_date, plan_code)
