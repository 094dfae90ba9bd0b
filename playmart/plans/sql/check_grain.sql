SELECT event_id, started_at, count(*) AS row_count FROM audit_fact GROUP BY ALL HAVING row_count > 1
