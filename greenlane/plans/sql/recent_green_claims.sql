SELECT
    scored_member_id AS member_id,
    form_code || '-' || folio_no AS folio,
    operator_name,
    first_leave_id,
    form_code,
    'VERDE' AS final_signal
FROM {{matched_claims}}
WHERE green_signal AND recently_received AND first_leave AND allowed_type AND short_duration
    AND electronic AND not_midwife AND not_self_issued AND psychiatric_limit
