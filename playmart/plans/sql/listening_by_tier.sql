WITH totals AS (
    SELECT plan_code, year(full_date)::INT AS year, month(full_date)::INT AS month,
        sum(minutes_played)::DECIMAL(20, 2) AS minutes, count(*) AS plays
    FROM plays GROUP BY ALL
),
whole AS (SELECT nullif(sum(minutes) * 100, 0)::HUGEINT AS hundredths FROM totals)
SELECT t.*,
    (((minutes * 200000)::HUGEINT + (FROM whole)) // (2 * (FROM whole)) / 10)::DECIMAL(4, 1) AS pct_of_total,
    1 + (SELECT count(*) FROM totals ahead WHERE ahead.minutes > t.minutes) AS tier_rank
FROM totals t
