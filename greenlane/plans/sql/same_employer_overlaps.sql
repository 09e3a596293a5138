SELECT
    l.leave_id,
    l.member_id,
    l.employer_id,
    coalesce(bool_or(b.employer_id = l.employer_id), false) AS same_employer
FROM leaves l
JOIN {{standing_leaves}} b ON b.member_id = l.member_id
WHERE b.issue_date <= l.issue_date
    AND b.leave_id <> l.leave_id
    AND (
        l.approved_from BETWEEN b.approved_from AND b.approved_to
        OR l.approved_to BETWEEN b.approved_from AND b.approved_to
        OR b.approved_from BETWEEN l.approved_from AND l.approved_to
        OR b.approved_to BETWEEN l.approved_from AND l.approved_to
    )
GROUP BY ALL
