WITH silver AS (
    SELECT DISTINCT ON (event_id) bronze_id, if(ingested_at < '2024-03-01', 1, 2) AS run_number
    FROM usable ORDER BY run_number, ingested_at DESC, bronze_id DESC
)
SELECT event_id, started_at, user_sk, content_sk, device_sk, date_key, minutes_played, play_count,
    completed_plays, run_number
FROM delivered_plays JOIN silver USING (bronze_id)
