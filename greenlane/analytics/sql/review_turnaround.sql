WITH waits AS (
    SELECT
        date_trunc('month', received_at)::DATE AS received_month,
        operator_name,
        (
            (SELECT epoch_us(min(entered_at)) FROM revisions r WHERE r.leave_id = i.first_leave_id)
            - epoch_us(received_at)
        ) / 3.6e9 AS wait
    FROM intake i
    WHERE received_at IS NOT NULL
),
summaries AS (
    SELECT
        received_month,
        operator_name,
        count(*) AS intake_rows,
        count(*) FILTER (wait < 0) AS early_rows,
        count(*) FILTER (wait >= 0) AS reviewed_rows,
        list(wait ORDER BY wait) FILTER (wait >= 0) AS in_order
    FROM waits
    GROUP BY received_month, operator_name
)
SELECT
    * EXCLUDE (in_order),
    in_order[(reviewed_rows + 1) // 2] AS median_hours,
    in_order[(9 * reviewed_rows + 9) // 10] AS p90_hours
FROM summaries
