SELECT event_id, started_at, user_id, plan_code, monthly_price, country, title, artist_name, content_type,
    is_explicit, device_type, os_version, full_date, year(full_date)::INT AS year,
    month(full_date)::INT AS month, weekofyear(full_date)::INT AS iso_week, dayname(full_date) AS weekday,
    minutes_played, play_count, completed_plays
FROM plays
JOIN content_items USING (content_id)
LEFT JOIN artists USING (artist_id)
LEFT JOIN devices USING (device_id)
