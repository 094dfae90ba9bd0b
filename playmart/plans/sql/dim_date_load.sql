SELECT date_key, full_date, year(full_date)::INT AS year, month(full_date)::INT AS month,
    weekofyear(full_date)::INT AS iso_week, dayname(full_date) AS weekday, count(event_id) AS source_plays
FROM calendar LEFT JOIN playback_events ON started_at::DATE = full_date
GROUP BY ALL
