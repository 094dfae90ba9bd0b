SELECT event_id, minutes_played, play_count, completed_plays
FROM audit_fact WHERE least(minutes_played, play_count, completed_plays) < 0
