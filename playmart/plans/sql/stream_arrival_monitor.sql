SELECT date_trunc('hour', r.ingested_at) AS hour_start, r.source_system, count(*) AS deliveries,
    count(*) - count(u.bronze_id) AS unusable, count(*) FILTER (is_late) AS late,
    count(*) FILTER (u.ingested_at < u.started_at) AS early, min(u.started_at) AS oldest_play
FROM playback_events_raw r LEFT JOIN usable u USING (bronze_id)
GROUP BY ALL
