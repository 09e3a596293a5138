WITH RECURSIVE links AS {{back_to_back_leaves}},
reached (leave_id, member_id, distance, origin_leave_id) AS (
    SELECT leave_id, member_id, 1, min(previous_leave_id)
    FROM links
    WHERE previous_decision IN (2, 4)
    GROUP BY leave_id, member_id
    UNION ALL
    SELECT links.leave_id, links.member_id, distance + 1, min(origin_leave_id)
    FROM reached
    JOIN links ON links.previous_leave_id = reached.leave_id
    GROUP BY links.leave_id, links.member_id, distance
)
SELECT *
FROM reached
QUALIFY distance = min(distance) OVER (PARTITION BY leave_id)
