SELECT started_at::DATE AS play_date, count(*) AS event_count,
    count(*) FILTER (ingested_at <= started_at + INTERVAL 24 HOUR) AS within_1_day,
    count(*) FILTER (ingested_at <= started_at + INTERVAL 72 HOUR) AS within_3_days,
    count(*) FILTER (ingested_at <= started_at + INTERVAL 168 HOUR) AS within_7_days,
    max(ingested_at) AS complete_at
FROM earliest GROUP BY ALL
