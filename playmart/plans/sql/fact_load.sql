SELECT event_id, started_at, user_sk, content_sk, device_sk, date_key, minutes_played, play_count,
    completed_plays
FROM plays
