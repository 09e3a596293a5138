-- The rows that are on the report of any run date that passes their reception and their tenure.
SELECT
    j.scored_member_id AS member_id,
    j.form_code || '-' || j.folio_no AS folio,
    j.operator_name,
    j.first_leave_id,
    j.form_code,
    'VERDE' AS final_signal,
    j.received_at::DATE AS received_date,
    t.credit,
    t.valid_from
FROM {{judged_claims}} j
JOIN {{cover_combinations}} t ON t.member_id = j.member_id
LEFT JOIN causes c ON c.cause_code = j.cause_code
WHERE list_has_all(['recently_received', 'enough_tenure'], j.failures)
