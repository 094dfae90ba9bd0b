WITH user_months AS (SELECT user_id, make_date(2024, unnest(range(1, 5)), 1) AS month_start FROM app_users),
prices AS (
    SELECT month_start, coalesce(a.monthly_price, 0) AS was, b.monthly_price AS became
    FROM user_months m
    ASOF LEFT JOIN versions a ON a.user_id = m.user_id AND month_start::TIMESTAMPTZ >= a.valid_from
    ASOF JOIN versions b ON b.user_id = m.user_id AND month_start::TIMESTAMPTZ + INTERVAL 1 MONTH >= b.valid_from
)
SELECT month_start, COLUMNS(* EXCLUDE (month_start))::DECIMAL(20, 2)
FROM (
    SELECT month_start, sum(was) AS opening, sum(if(was = 0, became, 0)) AS started_paying,
        sum(if(was > 0, greatest(became - was, 0), 0)) AS raised,
        sum(if(became > 0, least(became - was, 0), 0)) AS lowered,
        sum(if(became = 0, -was, 0)) AS stopped_paying, sum(became) AS closing
    FROM prices GROUP BY ALL
)
