SELECT event_id, user_id, content_id, device_id, session_id, started_at, ms_played, completed, source,
    is_late, ingested_at
FROM latest
