-- Every leave as each run knew it, with the two rules on its member's other leaves.
WITH known AS (
    SELECT
        r.*,
        l.leave_id, l.member_id, l.start_date, l.issue_date,
        c.decision_code, c.status_code, c.approved_from, c.approved_to, c.cause_code
    FROM leaves l
    JOIN {{leave_version_history}} c USING (leave_id)
    JOIN {{past_runs}} r
        ON c.known_from <= r.run_time AND r.run_time < coalesce(c.known_until, 'infinity')
),
claimed AS (
    FROM known l
    WHERE EXISTS (FROM intake i WHERE i.first_leave_id = l.leave_id AND i.received_at <= l.run_time)
)
SELECT
    l.*,
    NOT EXISTS (
        FROM known b
        WHERE b.run_date = l.run_date AND b.member_id = l.member_id AND b.leave_id < l.leave_id
            AND b.decision_code IN (2, 4) AND b.approved_to + 1 = l.start_date
    ) AS no_adverse_predecessor,
    NOT EXISTS (
        FROM known b
        WHERE b.run_date = l.run_date AND b.member_id = l.member_id AND b.leave_id <> l.leave_id
            AND b.issue_date <= l.issue_date
            AND b.decision_code <> 2 AND b.status_code NOT IN (8, 12, 13, 15)
            AND (
                l.approved_from BETWEEN b.approved_from AND b.approved_to
                OR l.approved_to BETWEEN b.approved_from AND b.approved_to
                OR b.approved_from BETWEEN l.approved_from AND l.approved_to
                OR b.approved_to BETWEEN l.approved_from AND l.approved_to
            )
    ) AS no_overlap
FROM claimed l
