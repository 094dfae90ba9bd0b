FROM (SELECT (SELECT max(started_at) FROM latest) AS silver_max, (SELECT max(started_at) FROM loaded) AS fact_max)
WHERE silver_max <> fact_max
