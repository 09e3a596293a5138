SELECT
    l.leave_id,
    l.member_id,
    CASE
        WHEN bool_or(c.valid_to >= l.issue_date) THEN 'covered'
        WHEN count(c.valid_from) > count(c.valid_to) THEN 'open_ended'
        ELSE 'uncovered'
    END AS cover
FROM leaves l
LEFT JOIN contracts c ON c.member_id = l.member_id AND c.valid_from <= l.issue_date
GROUP BY l.leave_id, l.member_id
