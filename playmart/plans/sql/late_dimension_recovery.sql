WITH silver AS (
    SELECT DISTINCT ON (event_id) *
    FROM (SELECT *, 1 AS export_number FROM playback_events UNION ALL SELECT *, 2 FROM new_item_plays)
    WHERE ms_played >= 0 AND session_id <> ''
    ORDER BY export_number
),
all_versions AS (
    SELECT user_sk, user_id, valid_from, true AS had_version FROM versions
    UNION ALL
    SELECT (SELECT count(*) FROM versions) + row_number() OVER (ORDER BY user_id, valid_from),
        user_id, valid_from, false
    FROM $user_history_merge m
    WHERE NOT EXISTS (FROM versions v WHERE v.user_id = m.user_id AND v.valid_from <= m.valid_from)
),
all_items AS (
    SELECT content_sk, content_id, true AS had_item FROM content_keys
    UNION ALL
    SELECT (SELECT count(*) FROM content_keys) + row_number() OVER (ORDER BY content_id), content_id, false
    FROM $content_upsert WHERE outcome = 'inserted'
),
looked_up AS (
    SELECT *, (user_sk + content_sk + date_key) NOTNULL AS recovered
    FROM silver e
    ASOF LEFT JOIN all_versions v ON e.user_id = v.user_id AND e.started_at >= v.valid_from
    LEFT JOIN all_items USING (content_id)
    LEFT JOIN device_keys USING (device_id)
    LEFT JOIN calendar ON full_date = started_at::DATE
)
SELECT event_id, started_at, had_version IS NOT TRUE AS no_version, had_item IS NOT TRUE AS no_content, recovered,
    if(recovered, user_sk, NULL) AS user_sk, if(recovered, content_sk, NULL) AS content_sk,
    if(recovered, device_sk, NULL) AS device_sk,
    if(recovered, (ms_played::BIGINT + 300) // 600 * 0.01, NULL)::DECIMAL(10, 2) AS minutes_played
FROM looked_up WHERE (had_version AND had_item AND date_key NOTNULL) IS NOT TRUE
