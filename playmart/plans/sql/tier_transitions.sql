SELECT year(b.valid_from)::INT AS year, month(b.valid_from)::INT AS month,
    a.plan_code AS from_plan, b.plan_code AS to_plan, count(*) AS moves, count(DISTINCT a.user_id) AS movers,
    count(*) FILTER (b.monthly_price > a.monthly_price) AS upgrades,
    count(*) FILTER (b.monthly_price < a.monthly_price) AS downgrades,
    sum(b.monthly_price - a.monthly_price)::DECIMAL(20, 2) AS price_change
FROM versions a JOIN versions b ON a.user_id = b.user_id AND a.valid_to = b.valid_from
GROUP BY ALL
