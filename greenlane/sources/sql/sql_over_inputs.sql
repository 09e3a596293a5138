SELECT operator_name, count(*) AS intake_rows, sum(days_requested)::BIGINT AS total_days
FROM intake i
WHERE received_at >= TIMESTAMP '2024-01-26 00:00:00'
    AND NOT EXISTS (FROM actions a WHERE a.member_id = i.member_id AND a.action_code = 27)
GROUP BY operator_name
