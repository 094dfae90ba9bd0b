WITH parts AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries,
        row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, bronze_id) AS copy_number,
        1 + (ingested_at >= '2024-02-01')::INT + (ingested_at >= '2024-03-01')::INT
            + (ingested_at >= '2024-04-01')::INT AS part_number
    FROM usable
),
winners AS (
    SELECT DISTINCT ON (event_id) * FROM parts
    ORDER BY part_number, if(part_number IN (1, 3), -copy_number, copy_number)
)
SELECT w.event_id, w.started_at, w.ingested_at, part_number, deliveries, user_sk, content_sk, minutes_played
FROM winners w LEFT JOIN delivered_plays USING (bronze_id)
