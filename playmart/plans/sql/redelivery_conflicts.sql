SELECT event_id, count(*) AS deliveries,
    count(DISTINCT (user_id, content_id, device_id, session_id, started_at, ms_played, completed, source))
        AS variants,
    min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival,
    first(ms_played ORDER BY ingested_at, bronze_id) AS first_ms,
    last(ms_played ORDER BY ingested_at, bronze_id) AS last_ms
FROM usable GROUP BY ALL HAVING variants > 1
