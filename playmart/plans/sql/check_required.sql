SELECT event_id,
    concat_ws(',',
        if(user_sk ISNULL, 'user_sk', NULL), if(content_sk ISNULL, 'content_sk', NULL),
        if(date_key ISNULL, 'date_key', NULL), if(started_at ISNULL, 'started_at', NULL),
        if(minutes_played ISNULL, 'minutes_played', NULL)
    ) AS null_columns
FROM audit_fact WHERE null_columns <> ''
