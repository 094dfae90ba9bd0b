FROM (
    SELECT subscription_id, s.user_id,
        CASE
            WHEN s.user_id NOT IN (SELECT user_id FROM app_users) THEN 'unknown_user'
            WHEN plan_id NOT IN (SELECT plan_id FROM price_plans) THEN 'unknown_plan'
            WHEN v.user_id ISNULL THEN 'same_start'
            WHEN is_current THEN if(ended_at NOTNULL, 'ended_but_current', NULL)
            WHEN ended_at ISNULL THEN 'never_closed'
            WHEN ended_at <> valid_to THEN if(ended_at < valid_to, 'gap', 'overlap')
        END AS finding,
        ended_at, valid_to AS next_start
    FROM subscriptions s
    LEFT JOIN (FROM version_starts JOIN versions USING (user_id, valid_from)) v USING (subscription_id)
)
WHERE finding NOTNULL
