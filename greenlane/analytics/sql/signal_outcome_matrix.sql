SELECT
    date_trunc('month', issue_date)::DATE AS issue_month,
    model_signal,
    count(DISTINCT leave_id) FILTER (decision_code = 1) AS approved,
    count(DISTINCT leave_id) FILTER (decision_code = 2) AS rejected,
    count(DISTINCT leave_id) FILTER (decision_code = 4) AS reduced,
    count(DISTINCT leave_id) FILTER (decision_code NOT IN (1, 2, 4)) AS other_decision,
    count(DISTINCT leave_id) FILTER (decision_code IS NULL) AS undecided,
    (rejected + reduced) / nullif(approved + rejected + reduced + other_decision, 0) AS adverse_rate
FROM {{scored_leaves}}
WHERE issue_date IS NOT NULL
GROUP BY 1, 2
