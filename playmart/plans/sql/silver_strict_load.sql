WITH days AS (
    SELECT ingested_at::DATE AS arrival_date, count(*) AS deliveries,
        count(*) FILTER (NOT passes_gate) AS gated_out,
        count(*) FILTER (passes_gate AND bad_columns <> '') AS violations
    FROM judged GROUP BY ALL
),
entries AS (
    SELECT event_id, min(arrival_date) AS entered
    FROM usable JOIN days ON arrival_date = ingested_at::DATE AND violations = 0
    GROUP BY ALL
)
SELECT *, violations = 0 AS accepted, (SELECT count(*) FROM entries WHERE entered = arrival_date) AS inserted
FROM days
