SELECT phase, user_id, plan_code, monthly_price, valid_from, valid_to, valid_to ISNULL AS is_current
FROM (
    SELECT unnest(['before', 'after teardown']) AS phase, * FROM versions
    UNION ALL BY NAME
    SELECT 'after change' AS phase, * FROM changed_versions
)
SEMI JOIN booked_changes USING (user_id)
