SELECT content_sk, content_id, title, content_type, artist_name, duration_seconds, release_date, is_explicit
FROM content_keys JOIN content_items USING (content_id) LEFT JOIN artists USING (artist_id)
