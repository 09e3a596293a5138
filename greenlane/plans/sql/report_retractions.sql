WITH reported AS (
    SELECT first_leave_id, claimant_id, run_date AS reported_on
    FROM {{claims_reported_then}}
    QUALIFY run_date = min(run_date) OVER (PARTITION BY first_leave_id)
),
tested AS (
    SELECT
        first_leave_id,
        reported_on,
        l.run_date,
        concat_ws(
            ',',
            if(count(a.member_id) > 0, 'no_blocking_action', NULL),
            if(bool_and(no_adverse_predecessor), NULL, 'no_adverse_predecessor'),
            if(bool_and(no_overlap), NULL, 'no_overlap')
        ) AS failed_rules
    FROM reported
    JOIN {{leaves_as_known_then}} l ON l.leave_id = first_leave_id AND l.run_date > reported_on
    LEFT JOIN {{blocking_actions}} a ON a.member_id = claimant_id AND a.recorded_at <= l.run_time
    GROUP BY first_leave_id, reported_on, l.run_date
)
SELECT
    first_leave_id,
    reported_on,
    min(run_date) AS retracted_on,
    arg_min(failed_rules, run_date) AS failed_rules
FROM tested
WHERE failed_rules <> ''
GROUP BY first_leave_id, reported_on
