-- Every matched claim with all sixteen rules, and the names of those that it does not pass.
WITH flagged AS (
    SELECT
        m.*,
        l.decision_code,
        l.cause_code,
        c.cover,
        r.remark_kind,
        b.member_id IS NULL AS no_blocking_action,
        s.leave_id IS NULL AS no_adverse_predecessor,
        o.leave_id IS NULL AS no_overlap,
        c.cover IS NOT DISTINCT FROM 'covered' AS contract_in_force,
        nullif(r.remark_kind, 'no_remark') = 'accepted' AS employer_accepted,
        EXISTS (
            FROM {{cover_combinations}} t
            WHERE t.member_id = m.member_id AND abs(t.tenure_months) > 2
        ) AS enough_tenure
    FROM {{matched_claims}} m
    LEFT JOIN leaves l ON l.leave_id = m.first_leave_id
    LEFT JOIN {{blocked_members}} b ON b.member_id = m.member_id
    LEFT JOIN {{adverse_successors}} s ON s.leave_id = m.first_leave_id
    LEFT JOIN {{overlapping_leaves}} o ON o.leave_id = m.first_leave_id
    LEFT JOIN {{contract_cover}} c ON c.leave_id = m.first_leave_id
    LEFT JOIN {{remark_kinds}} r ON r.leave_id = m.first_leave_id
),
listed AS (
    SELECT
        *,
        (SELECT list(rule_name ORDER BY rule_no) FROM {{rule_names}}) AS names,
        [
            no_blocking_action, green_signal, no_adverse_predecessor, recently_received,
            first_leave, allowed_type, short_duration, electronic, not_midwife, enough_tenure,
            not_self_issued, psychiatric_limit, employer_accepted, contract_in_force, no_overlap,
            within_diagnosis_cap
        ] AS flags
    FROM flagged
)
SELECT
    * EXCLUDE (names, flags),
    list_filter(names, lambda name, n: flags[n] IS NOT TRUE) AS failures,
    list_filter(names, lambda name, n: flags[n] IS NULL) AS unknowns
FROM listed
