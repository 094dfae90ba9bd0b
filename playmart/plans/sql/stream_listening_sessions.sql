WITH paused AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER w > 1800000000 AS opens
    FROM playback_events WHERE ms_played >= 0
    WINDOW w AS (PARTITION BY user_id ORDER BY started_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY started_at) AS session_number
    FROM paused
)
SELECT user_id, min(started_at) AS first_play, max(started_at) AS last_play, count(*) AS plays,
    sum(ms_played)::BIGINT AS total_ms
FROM numbered GROUP BY user_id, session_number
