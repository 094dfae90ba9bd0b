SELECT bronze_id, event_id, started_at, ingested_at, is_late, bronze_id IN (SELECT bronze_id FROM latest) AS kept
FROM usable
WHERE event_id = (SELECT event_id FROM usable GROUP BY ALL ORDER BY count(*) DESC, event_id LIMIT 1)
