FROM $playback_wide ORDER BY started_at, event_id LIMIT 20
