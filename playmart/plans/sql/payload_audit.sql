WITH parsed AS (
    SELECT *, if(try(json_type(raw_payload)) = 'OBJECT', raw_payload, NULL) AS payload FROM usable
),
compared AS (
    SELECT *, concat_ws(',',
        if((payload -> 'event_id')::TEXT = event_id::TEXT, NULL, 'event_id'),
        if((payload -> 'user_id')::TEXT = user_id::TEXT, NULL, 'user_id'),
        if((payload -> 'content_id')::TEXT = content_id::TEXT, NULL, 'content_id'),
        if((payload -> 'ms_played')::TEXT = ms_played::TEXT, NULL, 'ms_played')
    ) AS differing
    FROM parsed
)
SELECT bronze_id, event_id,
    CASE WHEN raw_payload ISNULL THEN 'missing' WHEN payload ISNULL THEN 'malformed' ELSE 'mismatch' END
        AS finding,
    if(payload NOTNULL, differing, NULL) AS bad_fields
FROM compared WHERE differing <> ''
