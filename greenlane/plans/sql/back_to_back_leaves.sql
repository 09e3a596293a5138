-- Every pair of a leave and an earlier leave of its member that ends the day before it starts.
SELECT
    later.leave_id,
    later.member_id,
    later.start_date,
    earlier.leave_id AS previous_leave_id,
    earlier.decision_code AS previous_decision
FROM leaves later
JOIN leaves earlier
    ON earlier.member_id = later.member_id AND earlier.approved_to + 1 = later.start_date
WHERE earlier.leave_id < later.leave_id
