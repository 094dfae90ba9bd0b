WITH moves AS (
    SELECT user_id, changed_at, arg_max(country, change_id) AS country
    FROM user_changes WHERE country NOTNULL GROUP BY ALL
),
instants AS (SELECT user_id, valid_from FROM versions UNION SELECT user_id, changed_at FROM moves),
states AS (
    SELECT i.user_id, coalesce(m.country, v.country) AS country, plan_code, monthly_price, i.valid_from
    FROM instants i
    ASOF JOIN versions v ON i.user_id = v.user_id AND i.valid_from >= v.valid_from
    ASOF LEFT JOIN moves m ON i.user_id = m.user_id AND i.valid_from >= m.changed_at
),
stretches AS (
    FROM states
    QUALIFY (country, plan_code, monthly_price) IS DISTINCT FROM
        lag((country, plan_code, monthly_price)) OVER (PARTITION BY user_id ORDER BY valid_from)
),
changed AS (
    SELECT user_id,
        arg_max(COLUMNS(['email', 'display_name', 'age_band']), (changed_at, change_id)),
        arg_min(COLUMNS(['signup_date', 'marketing_source']), (changed_at, change_id))
    FROM user_changes GROUP BY user_id
)
SELECT s.*, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w ISNULL AS is_current,
    coalesce(c.email, u.email) AS email, coalesce(c.display_name, u.display_name) AS display_name,
    coalesce(c.age_band, u.age_band) AS age_band, coalesce(u.signup_date, c.signup_date) AS signup_date,
    coalesce(u.marketing_source, c.marketing_source) AS marketing_source
FROM stretches s JOIN app_users u USING (user_id) LEFT JOIN changed c USING (user_id)
WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
