SELECT count(*) AS silver_rows, count(user_sk) AS fact_rows, count(*) - count(user_sk) AS difference
FROM latest LEFT JOIN loaded USING (event_id)
