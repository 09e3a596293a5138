WITH decided AS (
    SELECT max(risk_score) AS threshold, decision_code IN (2, 4) AS adverse
    FROM {{scored_leaves}}
    WHERE decision_code IS NOT NULL AND isfinite(risk_score) AND risk_score BETWEEN 0 AND 1
    GROUP BY leave_id, decision_code
),
curve AS (
    SELECT DISTINCT
        threshold,
        count(*) OVER (ORDER BY threshold) AS passed,
        count(*) FILTER (adverse) OVER (ORDER BY threshold) AS passed_adverse,
        cume_dist() OVER (ORDER BY threshold) AS pass_share
    FROM decided
)
SELECT *, passed_adverse / passed AS adverse_rate
FROM curve
