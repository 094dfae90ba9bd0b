WITH fates AS (
    SELECT ingested_at::DATE AS arrival_date,
        CASE
            WHEN NOT passes_gate THEN 'gated_out'
            WHEN bad_columns <> '' THEN 'untypable'
            WHEN bronze_id NOT IN (SELECT bronze_id FROM latest) THEN 'superseded'
            WHEN bronze_id NOT IN (SELECT bronze_id FROM loaded) THEN 'not_in_fact'
            ELSE 'loaded'
        END AS fate
    FROM judged
)
SELECT arrival_date, count(*) AS deliveries, count(*) FILTER (fate = 'gated_out') AS gated_out,
    count(*) FILTER (fate = 'untypable') AS untypable, count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'not_in_fact') AS not_in_fact, count(*) FILTER (fate = 'loaded') AS loaded
FROM fates GROUP BY ALL
