SELECT source_system, source_file, count(*) AS deliveries, count(*) AS distinct_ids,
    min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival
FROM (
    SELECT source_system, source_file, ingested_at FROM playback_events_raw
    UNION ALL
    SELECT 'mobile_app', strftime(started_at, 'plays_%Y%m%d.jsonl'), started_at + INTERVAL 1 HOUR
    FROM playback_events
)
GROUP BY ALL
