WITH judged AS {{judged_claims}},
steps AS (SELECT *, list(rule_name) OVER (ORDER BY rule_no) AS so_far FROM {{rule_names}})
SELECT
    rule_no,
    rule_name,
    (SELECT count(*) FROM judged WHERE list_contains(failures, rule_name)) AS failed,
    (SELECT count(*) FROM judged WHERE failures = [rule_name]) AS only_failed,
    (SELECT count(*) FROM judged WHERE NOT list_has_any(failures, so_far)) AS remaining
FROM steps
