SELECT DISTINCT ON (event_id)
    event_id, user_id, content_id, device_id, session_id, started_at, ms_played, completed, source,
    is_late, ingested_at,
    CASE WHEN ingested_at < '2024-02-01' THEN 1 WHEN ingested_at < '2024-03-15' THEN 2 ELSE 3 END AS load_number
FROM usable
ORDER BY load_number, ingested_at DESC, bronze_id DESC
