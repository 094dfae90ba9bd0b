WITH daily AS (SELECT user_id, full_date, sum(minutes_played) AS listened FROM plays GROUP BY ALL)
SELECT user_id, a.full_date AS play_date, a.listened::DECIMAL(20, 2) AS minutes,
    (sum(b.listened) FILTER (a.full_date - b.full_date < 7))::DECIMAL(20, 2) AS minutes_7d,
    (sum(b.listened) FILTER (a.full_date - b.full_date < 28))::DECIMAL(20, 2) AS minutes_28d,
    min(nullif(a.full_date - b.full_date, 0))::INT AS days_since_previous
FROM daily a JOIN daily b USING (user_id)
WHERE b.full_date <= a.full_date
GROUP BY ALL
