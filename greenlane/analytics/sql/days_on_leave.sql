-- One row for each day of each valid leave.
SELECT
    leave_id,
    member_id,
    approved_from,
    approved_from + unnest(range(approved_to - approved_from + 1))::INT AS calendar_date
FROM {{standing_leaves}}
WHERE member_id IS NOT NULL AND approved_from <= approved_to
