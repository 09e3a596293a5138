SELECT
    leave_id,
    member_id,
    concat_ws(
        ',',
        CASE WHEN member_id IS NULL THEN 'no_member' END,
        CASE WHEN issue_date IS NULL THEN 'no_issue_date' END,
        CASE WHEN start_date IS NULL THEN 'no_start_date' END,
        CASE WHEN status_code IS NULL THEN 'no_status' END,
        CASE WHEN approved_from IS NULL OR approved_to IS NULL THEN 'open_period' END,
        CASE WHEN approved_to < approved_from THEN 'reversed_period' END
    ) AS faults
FROM leaves
WHERE faults <> ''
