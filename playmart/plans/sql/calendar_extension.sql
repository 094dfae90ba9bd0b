WITH months(first_day, opened_by) AS (
    VALUES (DATE '2023-12-01', 3), ('2024-01-01', 1), ('2024-02-01', 1), ('2024-03-01', 1), ('2024-04-01', 2),
        ('2024-05-01', 2)
),
silver AS (
    SELECT date_trunc('month', started_at)::DATE AS first_day, (ms_played::BIGINT + 300) // 600 * 0.01 AS minutes,
        content_id IN (SELECT content_id FROM content_items)
            AND EXISTS (FROM versions v WHERE v.user_id = e.user_id AND valid_from <= started_at) AS admitted
    FROM playback_events e WHERE ms_played >= 0 AND session_id <> ''
)
SELECT run_number::INT AS run_number, strftime(first_day, '%Y%m')::INT AS play_month,
    day(last_day(first_day)) AS calendar_days, count(admitted) AS silver_rows, count(*) FILTER (admitted) AS fact_rows,
    count(*) FILTER (admitted AND run_number = opened_by) AS added_rows,
    coalesce(sum(minutes) FILTER (admitted), 0)::DECIMAL(20, 2) AS minutes
FROM months JOIN range(1, 4) AS runs(run_number) ON run_number >= opened_by LEFT JOIN silver USING (first_day)
GROUP BY ALL
