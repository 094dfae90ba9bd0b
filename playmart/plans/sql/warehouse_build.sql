WITH landed AS (
    SELECT event_id, started_at + INTERVAL 1 HOUR AS ingested_at, NULL::BIGINT AS bronze_id
    FROM playback_events
    WHERE event_id >= 0 AND ms_played >= 0 AND length(source) <= 20
        AND regexp_full_match(session_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
),
winners AS (
    SELECT DISTINCT ON (event_id) *
    FROM (FROM landed UNION ALL SELECT event_id, ingested_at, bronze_id FROM usable)
    ORDER BY ingested_at DESC, bronze_id DESC NULLS LAST
),
fact AS (
    SELECT *, false AS is_late FROM plays SEMI JOIN (FROM winners WHERE bronze_id ISNULL) USING (event_id)
    UNION ALL BY NAME
    FROM delivered_plays SEMI JOIN winners USING (bronze_id)
)
SELECT plan_code, year(full_date)::INT AS year, month(full_date)::INT AS month, count(*) AS plays,
    sum(minutes_played)::DECIMAL(20, 2) AS minutes, sum(completed_plays)::BIGINT AS completed_plays,
    count(*) FILTER (is_late) AS late_plays, count(*) FILTER (device_sk ISNULL) AS plays_without_device
FROM fact GROUP BY ALL
