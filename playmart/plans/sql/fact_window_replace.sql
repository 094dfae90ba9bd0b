WITH stored AS (FROM audit_fact WHERE started_at NOTNULL),
repaired AS (
    FROM stored WHERE started_at < '2023-12-01' OR started_at >= '2024-02-15'
    UNION ALL
    SELECT DISTINCT * FROM stored
    WHERE started_at >= '2024-01-01' AND started_at < '2024-02-15' AND COLUMNS(* EXCLUDE (device_sk)) NOTNULL
        AND least(minutes_played, play_count, completed_plays) >= 0
)
SELECT strftime(started_at, '%Y%m')::INT AS play_month, count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(minutes_played) FILTER (is_after), 0)::DECIMAL(20, 2) AS minutes_after
FROM (SELECT *, false AS is_after FROM stored UNION ALL SELECT *, true FROM repaired)
GROUP BY ALL
