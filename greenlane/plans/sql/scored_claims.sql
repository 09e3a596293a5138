SELECT
    p.folio_no,
    p.member_id,
    i.member_id AS intake_member_id,
    i.form_code || '-' || i.folio_no AS folio,
    i.first_leave_id,
    i.received_at::DATE AS received_date,
    if(contains(lower(i.reviewer), 'autvis'), 'autovis', p.model_signal) AS final_signal
FROM predictions p
LEFT JOIN intake i ON i.folio_no::TEXT || i.member_id = p.folio_no::TEXT || p.member_id
