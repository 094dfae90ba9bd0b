WITH covering AS (
    SELECT user_id, valid_from, coalesce(valid_to, 'infinity') AS valid_to
    FROM audit_dim_user WHERE valid_to ISNULL OR valid_to > valid_from
)
SELECT user_id, a.valid_to AS gap_from, min(b.valid_from) AS gap_to
FROM covering a JOIN covering b USING (user_id)
WHERE b.valid_to > a.valid_to
GROUP BY user_id, gap_from HAVING gap_to > gap_from
