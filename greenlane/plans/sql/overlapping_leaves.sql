SELECT leave_id, member_id
FROM {{same_employer_overlaps}}
