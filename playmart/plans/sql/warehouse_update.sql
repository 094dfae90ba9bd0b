WITH landed AS (SELECT *, started_at + INTERVAL 1 HOUR AS ingested_at, 1 AS load_number FROM playback_events),
exported AS (
    SELECT bronze_id, ingested_at,
        1 + (ingested_at >= '2024-03-01')::INT + (ingested_at >= '2024-04-01')::INT AS load_number
    FROM playback_events_raw
),
offers AS (
    SELECT event_id, ingested_at, NULL::BIGINT AS bronze_id, load_number, false AS is_late
    FROM landed
    WHERE event_id >= 0 AND ms_played >= 0 AND length(source) <= 20
        AND regexp_full_match(session_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
    UNION ALL
    SELECT event_id, ingested_at, bronze_id, load_number, is_late
    FROM usable JOIN exported USING (bronze_id, ingested_at)
),
winners AS (
    SELECT DISTINCT ON (event_id) * FROM offers ORDER BY load_number, ingested_at DESC, bronze_id DESC NULLS LAST
),
fact AS (
    SELECT event_id, plan_code, minutes_played
    FROM plays SEMI JOIN (FROM winners WHERE bronze_id ISNULL) USING (event_id)
    UNION ALL
    SELECT event_id, plan_code, minutes_played FROM delivered_plays SEMI JOIN winners USING (bronze_id)
),
arrivals AS (
    SELECT load_number, ingested_at::DATE AS arrival_date, count(*) AS bronze_rows
    FROM (FROM landed UNION ALL BY NAME FROM exported) GROUP BY ALL
)
SELECT load_number, arrival_date, bronze_rows, count(event_id) AS silver_rows,
    count(*) FILTER (is_late) AS late_events, count(plan_code) AS fact_rows,
    count(event_id) - count(plan_code) AS difference,
    coalesce(sum(minutes_played), 0)::DECIMAL(20, 2) AS minutes,
    coalesce(sum(minutes_played) FILTER (plan_code <> 'free'), 0)::DECIMAL(20, 2) AS paid_minutes
FROM arrivals
LEFT JOIN (SELECT *, ingested_at::DATE AS arrival_date FROM winners) USING (load_number, arrival_date)
LEFT JOIN fact USING (event_id)
GROUP BY load_number, arrival_date, bronze_rows
