WITH weeks AS (
    SELECT user_id, date_trunc('week', full_date) AS week_start, sum(minutes_played) AS minutes
    FROM (FROM plays UNION ALL BY NAME FROM loaded ANTI JOIN playback_events USING (event_id))
    GROUP BY ALL
),
steps AS (
    SELECT user_id, minutes < lag(minutes) OVER (PARTITION BY user_id ORDER BY week_start) AS fell FROM weeks
),
flagged AS (
    SELECT user_id, count(fell) AS declines_after
    FROM steps SEMI JOIN payers USING (user_id)
    GROUP BY ALL HAVING count(fell) >= 2 AND bool_and(fell)
)
SELECT user_id, declines AS declines_before, declines_after,
    CASE WHEN declines ISNULL THEN 'new' WHEN declines_after ISNULL THEN 'cleared' ELSE 'kept' END AS outcome
FROM declining FULL JOIN flagged USING (user_id)
