SELECT * EXCLUDE (user_sk) FROM versions
