SELECT user_id, plan_code FROM inactive
