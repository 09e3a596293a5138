SELECT DISTINCT
    j.folio_no, j.member_id, j.first_leave_id, j.scored_member_id, l.member_id AS leave_member_id
FROM {{judged_claims}} j
JOIN leaves l ON l.leave_id = j.first_leave_id
WHERE len(j.failures) = 0 AND (j.scored_member_id <> j.member_id OR l.member_id <> j.member_id)
