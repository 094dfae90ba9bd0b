WITH silver AS (
    SELECT DISTINCT ON (event_id) bronze_id FROM usable ORDER BY is_late, ingested_at DESC, bronze_id DESC
)
SELECT full_date AS play_date, count(*) FILTER (NOT is_late) AS plays_before, count(*) AS plays_after,
    count(*) AS plays_after_rerun, sum(minutes_played)::DECIMAL(20, 2) AS minutes_after
FROM delivered_plays JOIN silver USING (bronze_id)
WHERE NOT is_late OR full_date = '2024-01-01'
GROUP BY ALL
