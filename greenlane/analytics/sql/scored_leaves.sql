SELECT l.leave_id, l.issue_date, l.decision_code, p.model_signal, p.risk_score
FROM predictions p
JOIN intake i USING (folio_no, member_id)
JOIN leaves l ON l.leave_id = i.first_leave_id
