SELECT *
FROM actions
WHERE member_id IS NOT NULL AND action_code IN (27, 29, 42, 61, 62, 78)
