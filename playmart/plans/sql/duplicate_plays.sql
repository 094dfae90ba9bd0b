SELECT user_id, content_id, started_at, count(DISTINCT event_id) AS event_ids, min(event_id) AS first_id,
    max(event_id) AS last_id
FROM playback_events WHERE ms_played >= 0 AND session_id <> ''
GROUP BY ALL HAVING first_id < last_id
