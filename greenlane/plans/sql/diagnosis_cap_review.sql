WITH decided AS (
    SELECT
        dx_code,
        max_days,
        days_requested::BIGINT - max_days AS excess,
        (decision_code IN (2, 4))::INT AS adverse
    FROM {{capped_intake}} i
    JOIN leaves l ON l.leave_id = i.first_leave_id
)
SELECT
    dx_code,
    max_days,
    count(*) FILTER (excess <= 0) AS within_cap,
    avg(adverse) FILTER (excess <= 0) AS within_cap_rate,
    count(*) FILTER (excess BETWEEN 1 AND 3) AS just_over,
    avg(adverse) FILTER (excess BETWEEN 1 AND 3) AS just_over_rate,
    count(*) FILTER (excess > 3) AS far_over,
    avg(adverse) FILTER (excess > 3) AS far_over_rate
FROM decided
WHERE excess IS NOT NULL AND adverse IS NOT NULL
GROUP BY dx_code, max_days
