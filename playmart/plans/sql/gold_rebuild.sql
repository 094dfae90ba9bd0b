SELECT earlier.plan_code AS plan_before, v.plan_code AS plan_after, count(*) AS plays,
    sum((e.ms_played::BIGINT + 300) // 600 * 0.01)::DECIMAL(20, 2) AS minutes,
    count(*) FILTER (earlier.user_sk <> v.user_sk) AS rekeyed_plays
FROM playback_events e
ASOF JOIN changed_versions v ON e.user_id = v.user_id AND e.started_at >= v.valid_from
JOIN content_keys USING (content_id)
JOIN calendar c ON c.full_date = e.started_at::DATE
LEFT JOIN plays earlier USING (event_id)
WHERE e.ms_played >= 0 AND e.session_id <> ''
GROUP BY ALL
