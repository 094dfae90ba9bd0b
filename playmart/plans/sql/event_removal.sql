WITH bronze AS (
    SELECT if(regexp_full_match(event_id, '\d+'), try_cast(event_id AS BIGINT), NULL) AS event_id, source_system
    FROM playback_events_raw
),
stored AS (
    SELECT 'bronze' AS stored_in, event_id FROM bronze
    UNION ALL SELECT 'silver', event_id FROM latest
    UNION ALL SELECT 'fact', event_id FROM loaded
),
listed AS (SELECT DISTINCT event_id AS listed_id FROM bronze WHERE source_system = 'test_client')
SELECT layer, count(stored_in) AS rows_before, count(listed_id) AS rows_deleted,
    count(stored_in) - count(listed_id) AS rows_after
FROM (VALUES ('bronze'), ('silver'), ('fact')) AS layers(layer)
LEFT JOIN stored ON stored_in = layer
LEFT JOIN listed ON listed_id = event_id
GROUP BY ALL
