SELECT *, rank() OVER (PARTITION BY plan_code, year, month ORDER BY minutes DESC) AS artist_rank
FROM (
    SELECT plan_code, year(full_date)::INT AS year, month(full_date)::INT AS month, artist_name,
        sum(minutes_played)::DECIMAL(20, 2) AS minutes, count(*) AS plays
    FROM plays JOIN content_items USING (content_id) JOIN artists USING (artist_id)
    GROUP BY ALL
)
QUALIFY artist_rank <= 10
