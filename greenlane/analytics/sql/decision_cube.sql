WITH claims AS (
    SELECT i.*, l.decision_code, unnest(['month_group', 'month', 'group', 'total']) AS grain
    FROM intake i
    LEFT JOIN leaves l ON l.leave_id = i.first_leave_id
)
SELECT
    grain,
    CASE WHEN contains(grain, 'month') THEN date_trunc('month', received_at)::DATE END
        AS received_month,
    CASE WHEN contains(grain, 'group') THEN dx_group END AS dx_group,
    count(*) AS intake_rows,
    count(DISTINCT member_id) AS members,
    sum(coalesce(days_requested, 0))::BIGINT AS total_days,
    count(decision_code) AS decided,
    count(*) FILTER (decision_code = 2) AS rejected,
    count(*) FILTER (decision_code = 4) AS reduced,
    (rejected + reduced) / nullif(decided, 0) AS adverse_rate
FROM claims
GROUP BY 1, 2, 3
