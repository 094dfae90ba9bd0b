WITH silver AS (
    SELECT DISTINCT ON (event_id) *, ingested_at >= '2024-04-20' AS is_new
    FROM usable ORDER BY is_new, ingested_at DESC, bronze_id DESC
)
SELECT c.full_date AS play_date, count(*) FILTER (is_new) AS new_events,
    count(*) FILTER (is_new AND s.is_late) AS late_events,
    count(p.bronze_id) FILTER (NOT is_new) AS plays_before, count(p.bronze_id) AS plays_after,
    coalesce(sum(minutes_played) FILTER (NOT is_new), 0)::DECIMAL(20, 2) AS minutes_before,
    coalesce(sum(minutes_played), 0)::DECIMAL(20, 2) AS minutes_after
FROM silver s JOIN calendar c ON c.full_date = s.started_at::DATE LEFT JOIN delivered_plays p USING (bronze_id)
GROUP BY ALL HAVING bool_or(is_new)
