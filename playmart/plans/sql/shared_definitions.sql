-- Definitions that precede every statement.
WITH calendar AS (
    SELECT d::DATE AS full_date, strftime(d, '%Y%m%d')::INT AS date_key
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-05-01', INTERVAL 1 DAY) AS days(d)
),
version_starts AS (
    SELECT subscription_id, user_id, country, plan_code, monthly_price, started_at AS valid_from
    FROM subscriptions JOIN price_plans USING (plan_id) JOIN app_users USING (user_id)
    QUALIFY subscription_id = max(subscription_id) OVER (PARTITION BY user_id, started_at)
),
versions AS (
    SELECT row_number() OVER (ORDER BY user_id, valid_from) AS user_sk, * EXCLUDE (subscription_id),
        lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
        valid_from = max(valid_from) OVER (PARTITION BY user_id) AS is_current
    FROM version_starts
),
payers AS (FROM versions WHERE is_current AND plan_code <> 'free'),
content_keys AS (SELECT content_id, rank() OVER (ORDER BY content_id) AS content_sk FROM content_items),
device_keys AS (SELECT device_id, rank() OVER (ORDER BY device_id) AS device_sk FROM devices),

-- Plan changes of known users and plans, those of them that get booked, and the history with the latter.
plan_changes AS (
    SELECT DISTINCT change_id, user_id, plan_id, changed_at, u.country, plan_code, monthly_price
    FROM user_changes JOIN price_plans USING (plan_id) JOIN app_users u USING (user_id)
    QUALIFY change_id = max(change_id) OVER (PARTITION BY user_id, changed_at)
),
booked_changes AS (
    FROM plan_changes c
    WHERE NOT EXISTS (FROM subscriptions s WHERE s.user_id = c.user_id AND s.started_at >= c.changed_at)
),
changed_versions AS (
    SELECT row_number() OVER (ORDER BY user_id, valid_from) AS user_sk, *,
        lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
    FROM (
        SELECT user_id, plan_code, monthly_price, valid_from FROM versions
        UNION ALL
        SELECT user_id, plan_code, monthly_price, changed_at FROM booked_changes
    )
),

-- Every raw delivery with its faults, the usable ones typed, and the one that a single load keeps per event.
judged AS (
    SELECT *,
        (regexp_full_match(event_id, '\d+') AND regexp_full_match(ms_played, '\d+') AND session_id <> '')
            IS TRUE AS passes_gate,
        concat_ws(',',
            if(regexp_full_match(event_id, '\d+') AND try_cast(event_id AS BIGINT) NOTNULL, NULL, 'event_id'),
            if(regexp_full_match(user_id, ' *[+-]?\d+ *') AND try_cast(user_id AS BIGINT) NOTNULL,
                NULL, 'user_id'),
            if(regexp_full_match(content_id, ' *[+-]?\d+ *') AND try_cast(content_id AS BIGINT) NOTNULL,
                NULL, 'content_id'),
            if(coalesce(device_id, '') = ''
                OR regexp_full_match(device_id, ' *[+-]?\d+ *') AND try_cast(device_id AS BIGINT) NOTNULL,
                NULL, 'device_id'),
            if(regexp_full_match(session_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}'),
                NULL, 'session_id'),
            if(regexp_full_match(
                    started_at, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?')
                AND started_at NOT LIKE '0000%' AND try_cast(started_at AS TIMESTAMPTZ) NOTNULL,
                NULL, 'started_at'),
            if(regexp_full_match(ms_played, '\d+') AND try_cast(ms_played AS INT) NOTNULL, NULL, 'ms_played'),
            if(completed NOTNULL, NULL, 'completed'),
            if(length(source) <= 20, NULL, 'source')
        ) AS bad_columns
    FROM playback_events_raw
),
usable AS (
    SELECT *, epoch_us(ingested_at) - epoch_us(started_at) > 86400000000 AS is_late
    FROM (
        SELECT bronze_id, try_cast(event_id AS BIGINT) AS event_id, try_cast(user_id AS BIGINT) AS user_id,
            try_cast(content_id AS BIGINT) AS content_id, try_cast(device_id AS BIGINT) AS device_id,
            lower(session_id) AS session_id, try_cast(started_at AS TIMESTAMPTZ) AS started_at,
            try_cast(ms_played AS INT) AS ms_played, completed = 'true' AS completed, source,
            source_system, raw_payload, ingested_at
        FROM judged WHERE bad_columns = ''
    )
),
latest AS (SELECT DISTINCT ON (event_id) * FROM usable ORDER BY ingested_at DESC, bronze_id DESC),
earliest AS (SELECT DISTINCT ON (event_id) * FROM usable ORDER BY ingested_at, bronze_id),

-- What the fact makes of each of the application's plays, and would make of each usable delivery.
plays AS (
    SELECT e.*, user_sk, plan_code, monthly_price, country, content_sk, device_sk, date_key, full_date,
        ((ms_played::BIGINT + 300) // 600 * 0.01)::DECIMAL(10, 2) AS minutes_played,
        1 AS play_count, completed::INT AS completed_plays
    FROM playback_events e
    ASOF JOIN versions v ON e.user_id = v.user_id AND e.started_at >= v.valid_from
    JOIN content_keys USING (content_id)
    LEFT JOIN device_keys USING (device_id)
    JOIN calendar ON full_date = started_at::DATE
    WHERE ms_played >= 0 AND session_id <> ''
),
delivered_plays AS (
    SELECT e.*, user_sk, plan_code, content_sk, device_sk, date_key, full_date,
        ((ms_played::BIGINT + 300) // 600 * 0.01)::DECIMAL(10, 2) AS minutes_played,
        1 AS play_count, completed::INT AS completed_plays
    FROM usable e
    ASOF JOIN versions v ON e.user_id = v.user_id AND e.started_at >= v.valid_from
    JOIN content_keys USING (content_id)
    LEFT JOIN device_keys USING (device_id)
    JOIN calendar ON full_date = started_at::DATE
),
loaded AS (FROM delivered_plays SEMI JOIN latest USING (bronze_id)),
user_weeks AS (
    SELECT *, lag(week_start) OVER w AS previous_week, lag(minutes) OVER w AS previous_minutes
    FROM (
        SELECT user_id, date_trunc('week', full_date)::DATE AS week_start,
            sum(minutes_played)::DECIMAL(20, 2) AS minutes
        FROM plays GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY user_id ORDER BY week_start)
),
declining AS (
    SELECT user_id, count(*) AS declines
    FROM user_weeks SEMI JOIN payers USING (user_id)
    WHERE previous_week NOTNULL
    GROUP BY ALL HAVING count(*) >= 2 AND bool_and(minutes < previous_minutes)
),
inactive AS (
    FROM payers ANTI JOIN (
        FROM plays QUALIFY started_at >= max(started_at) OVER () - INTERVAL 720 HOUR
    ) USING (user_id)
)
