SELECT DISTINCT leave_id, member_id, start_date
FROM {{back_to_back_leaves}}
WHERE previous_decision IN (2, 4)
