WITH issues AS (
    SELECT DISTINCT member_id, issue_date FROM leaves
),
earlier AS (
    SELECT
        i.*,
        i.issue_date - e.issue_date AS days_ago,
        e.decision_code,
        e.approved_to - e.approved_from + 1 AS length
    FROM issues i
    LEFT JOIN leaves e ON e.member_id = i.member_id AND e.issue_date < i.issue_date
),
records AS (
    SELECT
        member_id,
        issue_date,
        count(*) FILTER (days_ago <= 365) AS prior_leaves,
        count(*) FILTER (days_ago <= 365 AND decision_code IN (2, 4)) AS prior_adverse,
        sum(if(days_ago <= 365 AND decision_code <> 2 AND length > 0, length, 0))::BIGINT
            AS prior_days,
        min(days_ago)::INT AS days_since_previous
    FROM earlier
    GROUP BY member_id, issue_date
)
SELECT leave_id, records.* EXCLUDE (issue_date)
FROM leaves
JOIN records USING (member_id, issue_date)
