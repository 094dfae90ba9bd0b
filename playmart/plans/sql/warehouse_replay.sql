SELECT event_id,
    CASE WHEN o.user_sk ISNULL THEN 'added' WHEN n.user_sk ISNULL THEN 'removed' ELSE 'changed' END AS outcome,
    o.started_at AS started_before, o.plan_code AS plan_before, o.minutes_played AS minutes_before,
    o.completed_plays AS completed_before,
    n.started_at AS started_after, n.plan_code AS plan_after, n.minutes_played AS minutes_after,
    n.completed_plays AS completed_after
FROM (FROM delivered_plays SEMI JOIN earliest USING (bronze_id)) o FULL JOIN loaded n USING (event_id)
WHERE (o.started_at, o.user_sk, o.content_sk, o.device_sk, o.minutes_played, o.completed_plays)
    IS DISTINCT FROM (n.started_at, n.user_sk, n.content_sk, n.device_sk, n.minutes_played, n.completed_plays)
