WITH arrivals AS (
    FROM versions WHERE valid_from < '2024-05-01'
    QUALIFY plan_code IS DISTINCT FROM lag(plan_code) OVER (PARTITION BY user_id ORDER BY valid_from)
),
stays AS (
    SELECT plan_code, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS left_at,
        (coalesce(left_at::DATE, DATE '2024-05-01') - valid_from::DATE)::INT AS days
    FROM arrivals
),
steps AS (
    SELECT plan_code, days, (SELECT count(*) FROM stays o WHERE o.plan_code = s.plan_code AND o.days >= s.days)
        AS at_risk, count(*) AS departures
    FROM stays s WHERE left_at NOTNULL GROUP BY plan_code, days
)
SELECT a.*, product(1 - b.departures / b.at_risk ORDER BY b.days) AS surviving
FROM steps a JOIN steps b ON a.plan_code = b.plan_code AND b.days <= a.days
GROUP BY ALL
