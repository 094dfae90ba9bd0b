SELECT *, findings = 0 AS passed
FROM (
    SELECT 'check_grain' AS check_name, count(*) AS findings FROM $check_grain
    UNION ALL SELECT 'check_foreign_keys', count(*) FROM $check_foreign_keys
    UNION ALL SELECT 'check_ranges', count(*) FROM $check_ranges
    UNION ALL SELECT 'check_freshness', count(*) FROM $check_freshness
    UNION ALL SELECT 'check_required', count(*) FROM $check_required
    UNION ALL SELECT 'check_one_current', count(*) FROM $check_one_current
    UNION ALL SELECT 'check_overlaps', count(*) FROM $check_overlaps
    UNION ALL SELECT 'check_coverage', count(*) FROM $check_coverage
    UNION ALL SELECT 'reconcile_counts', difference FROM $reconcile_counts
    UNION ALL SELECT 'missing_from_fact', count(*) FROM $missing_from_fact
)
