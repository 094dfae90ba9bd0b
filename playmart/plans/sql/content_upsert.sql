WITH states AS (
    SELECT *, false AS is_change FROM content_items
    UNION ALL BY NAME
    SELECT *, true AS is_change FROM content_changes
    WHERE length(title) <= 300 AND length(content_type) <= 20 AND duration_seconds > 0
        AND release_date NOTNULL AND is_explicit NOTNULL
)
SELECT content_id, title, content_type, artist_name, duration_seconds,
    first(release_date) OVER w AS release_date, is_explicit,
    CASE WHEN first(is_change) OVER w THEN 'inserted' WHEN is_change THEN 'updated' ELSE 'kept' END AS outcome
FROM states LEFT JOIN artists USING (artist_id)
WINDOW w AS (PARTITION BY content_id ORDER BY is_change, changed_at, change_id)
QUALIFY row_number() OVER w = count(*) OVER (PARTITION BY content_id)
