SELECT user_id, declines AS weeks_compared, declines AS weeks_declined FROM declining
