SELECT
    l.leave_id,
    c.valid_from,
    c.valid_to,
    date_diff('month', c.valid_from, l.issue_date)::INT AS months_held,
    CASE WHEN c.valid_from IS NOT NULL THEN (c.valid_to < l.issue_date) IS TRUE END AS lapsed
FROM leaves l
LEFT JOIN contracts c ON c.member_id = l.member_id AND c.valid_from <= l.issue_date
QUALIFY row_number() OVER (
    PARTITION BY l.leave_id ORDER BY c.valid_from DESC, c.valid_to DESC NULLS FIRST
) = 1
