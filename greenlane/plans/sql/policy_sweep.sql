WITH scenarios AS (
    SELECT day_limit, unnest([-1, 0, 2, 5]) AS cap_slack
    FROM (SELECT unnest([8, 15, 21, 31]) AS day_limit)
),
candidates AS (
    SELECT *
    FROM {{judged_claims}}
    WHERE dx_code IS NOT NULL
        AND list_has_all(['recently_received', 'short_duration', 'within_diagnosis_cap'], failures)
)
SELECT
    day_limit,
    cap_slack,
    count(days_requested) AS passed,
    coalesce(sum(days_requested), 0)::BIGINT AS total_days,
    count(*) FILTER (decision_code IN (2, 4)) AS adverse
FROM scenarios
LEFT JOIN candidates
    ON days_requested < day_limit AND (max_days IS NULL OR days_requested <= max_days + cap_slack)
GROUP BY day_limit, cap_slack
