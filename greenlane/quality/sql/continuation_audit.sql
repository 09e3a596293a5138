SELECT l.leave_id, l.member_id, i.continuation, max(b.previous_leave_id) AS previous_leave_id
FROM intake i
JOIN leaves l ON l.leave_id = i.first_leave_id
LEFT JOIN {{back_to_back_leaves}} b ON b.leave_id = l.leave_id
WHERE l.member_id IS NOT NULL
    AND l.start_date IS NOT NULL
    AND i.continuation = if(b.leave_id IS NULL, 'S', 'N')
GROUP BY l.leave_id, l.member_id, i.continuation
