SELECT grouping(plan_code, country, content_type, device_type)::INT AS rolled_up,
    plan_code, country, content_type, device_type, count(*) AS plays,
    count(*) FILTER (completed) AS completed_plays, sum(minutes_played)::DECIMAL(20, 2) AS minutes
FROM plays JOIN content_items USING (content_id) LEFT JOIN devices USING (device_id)
GROUP BY CUBE (plan_code, country, content_type, device_type)
HAVING count(*) > 0
