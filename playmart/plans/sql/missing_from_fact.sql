SELECT event_id, user_id, started_at,
    NOT EXISTS (FROM versions v WHERE v.user_id = s.user_id AND v.valid_from <= s.started_at) AS no_version,
    content_id NOT IN (SELECT content_id FROM content_items) AS no_content,
    started_at::DATE NOT IN (SELECT full_date FROM calendar) AS no_date
FROM latest s ANTI JOIN loaded USING (event_id)
