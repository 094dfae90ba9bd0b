"""Reports on listening, churn, subscribers and event arrivals.

Most take `plays`: one row per play with `started_at`, its measures, and the `user_id` and `plan_code` of the
user version valid at play time. `Star.plays` reads these rows from a persisted star schema, and
`attribute_plays` derives them from events. `history` is the user history or the user dimension.
"""
