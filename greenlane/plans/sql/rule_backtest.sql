WITH merits AS (SELECT rule_name FROM {{rule_names}} WHERE rule_name <> 'recently_received'),
tests AS (
    SELECT rule_name, [rule_name] AS tested FROM merits
    UNION ALL
    SELECT 'all_rules', list(rule_name) FROM merits
),
outcomes AS (
    SELECT rule_name, list_has_any(failures, tested) AS fails, decision_code IN (2, 4) AS adverse
    FROM tests
    LEFT JOIN {{judged_claims}} j ON j.decision_code IS NOT NULL
)
SELECT
    rule_name,
    count(*) FILTER (NOT fails) AS passed,
    count(*) FILTER (NOT fails AND adverse) AS passed_adverse,
    count(*) FILTER (fails) AS failed,
    count(*) FILTER (fails AND adverse) AS failed_adverse,
    passed_adverse / nullif(passed, 0) AS passed_rate,
    failed_adverse / nullif(failed, 0) AS failed_rate
FROM outcomes
GROUP BY rule_name
