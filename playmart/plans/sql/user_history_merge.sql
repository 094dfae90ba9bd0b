WITH starts AS (
    SELECT DISTINCT ON (user_id, valid_from) * EXCLUDE (is_change)
    FROM (
        SELECT user_id, country, plan_code, monthly_price, valid_from, false AS is_change FROM versions
        UNION ALL
        SELECT user_id, country, plan_code, monthly_price, changed_at, true FROM plan_changes
    )
    ORDER BY is_change DESC
)
SELECT *, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w ISNULL AS is_current
FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
