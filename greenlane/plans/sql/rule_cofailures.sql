WITH patterns AS (SELECT failures, count(*) AS claims FROM {{judged_claims}} GROUP BY failures),
pairs AS (
    SELECT a.rule_name AS rule_a, b.rule_name AS rule_b
    FROM {{rule_names}} a
    JOIN {{rule_names}} b ON a.rule_no < b.rule_no
),
counted AS (
    SELECT
        rule_a,
        rule_b,
        (
            SELECT coalesce(sum(claims), 0)::BIGINT
            FROM patterns
            WHERE list_has_all(failures, [rule_a, rule_b])
        ) AS both_failed,
        (
            SELECT coalesce(sum(claims), 0)::BIGINT
            FROM patterns
            WHERE list_has_any(failures, [rule_a, rule_b])
        ) AS either_failed
    FROM pairs
)
SELECT *, both_failed / nullif(either_failed, 0) AS jaccard
FROM counted
