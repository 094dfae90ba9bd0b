SELECT * EXCLUDE (offers), if(started_at < '2024-03-01', 1, 2) AS batch_number,
    (sum(offers) OVER copies - 1)::BIGINT AS skipped
FROM (
    SELECT *, (started_at < '2024-03-01')::INT + (started_at >= '2024-02-15')::INT AS offers
    FROM audit_fact WHERE event_id NOTNULL AND started_at NOTNULL
)
WINDOW copies AS (PARTITION BY event_id, started_at)
QUALIFY 1 = row_number() OVER (
    copies ORDER BY user_sk DESC, content_sk DESC, device_sk DESC, date_key DESC, minutes_played DESC,
        play_count DESC, completed_plays DESC)
