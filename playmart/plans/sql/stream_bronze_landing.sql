SELECT strftime(started_at, 'plays_%Y%m%d.jsonl') AS source_file, count(*) AS deliveries,
    count(*) AS distinct_events, count(*) - count(device_id) AS null_devices,
    coalesce(sum(ms_played), 0)::BIGINT AS total_ms
FROM playback_events GROUP BY ALL
