SELECT *, (minutes - previous_minutes)::DECIMAL(20, 2) AS minutes_change FROM user_weeks
