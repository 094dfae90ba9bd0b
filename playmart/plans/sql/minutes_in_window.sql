SELECT plan_code, sum(minutes_played)::DECIMAL(20, 2) AS minutes
FROM plays WHERE full_date < '2024-02-01' GROUP BY ALL
