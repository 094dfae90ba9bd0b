SELECT user_id, a.user_sk AS a_sk, b.user_sk AS b_sk, a.valid_from AS a_from, b.valid_from AS b_from
FROM audit_dim_user a JOIN audit_dim_user b USING (user_id)
WHERE a.valid_from < b.valid_from AND b.valid_from < coalesce(a.valid_to, 'infinity')
