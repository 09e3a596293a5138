-- The rows of every past report, with the member of the received claim.
SELECT
    l.run_date,
    m.scored_member_id AS member_id,
    m.form_code || '-' || m.folio_no AS folio,
    m.operator_name,
    m.first_leave_id,
    m.form_code,
    'VERDE' AS final_signal,
    m.member_id AS claimant_id
FROM {{matched_claims}} m
JOIN {{leaves_as_known_then}} l ON l.leave_id = m.first_leave_id
JOIN {{remark_kinds}} k ON k.leave_id = m.first_leave_id
JOIN contract_arrivals c ON c.member_id = m.member_id AND c.known_at <= l.run_time
LEFT JOIN beneficiary_arrivals b ON b.member_id = m.member_id AND b.known_at <= l.run_time
LEFT JOIN causes ON causes.cause_code = l.cause_code
WHERE m.received_at BETWEEN l.run_date - if(isodow(l.run_date) = 1, 3, 1) AND l.run_time
    AND m.scored_at <= l.run_time
    AND green_signal AND first_leave AND allowed_type AND short_duration AND electronic
    AND not_midwife AND not_self_issued AND psychiatric_limit AND within_diagnosis_cap
    AND no_adverse_predecessor AND no_overlap AND remark_kind = 'accepted'
    AND abs(coalesce(b.credited_months, 0) + date_diff('month', c.valid_from, l.run_date)) > 2
    AND EXISTS (
        FROM contract_arrivals own
        WHERE own.member_id = l.member_id AND own.known_at <= l.run_time
            AND l.issue_date BETWEEN own.valid_from AND own.valid_to
    )
    AND NOT EXISTS (
        FROM {{blocking_actions}} a WHERE a.member_id = m.member_id AND a.recorded_at <= l.run_time
    )
