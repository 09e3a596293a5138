SELECT
    i.folio_no, i.member_id, i.first_leave_id, l.member_id AS leave_member_id, l.issue_date,
    l.decision_code, l.cause_code, c.cause_label, c.cause_label2
FROM intake i
LEFT JOIN leaves l ON l.leave_id = i.first_leave_id
LEFT JOIN causes c ON c.cause_code = l.cause_code
