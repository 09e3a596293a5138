SELECT
    date_trunc('hour', received_at) AS hour_start,
    operator_name,
    count(*) AS intake_rows,
    count(*) FILTER (contains(lower(reviewer), 'autvis')) AS auto_reviewed,
    sum(coalesce(days_requested, 0))::BIGINT AS total_days
FROM intake
WHERE received_at IS NOT NULL
GROUP BY ALL
