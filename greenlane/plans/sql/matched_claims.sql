-- Every matching pair of an intake row and a prediction, with the rules that need no history.
SELECT
    i.*,
    p.member_id AS scored_member_id,
    p.scored_at,
    if(contains(lower(i.reviewer), 'autvis'), false, p.model_signal = 'VERDE') AS green_signal,
    i.received_at >= TIMESTAMP '2024-01-26 00:00:00' AS recently_received,
    i.continuation = 'N' AS first_leave,
    p.leave_type IN (1, 7) AS allowed_type,
    i.days_requested < 21 AS short_duration,
    p.channel_code = 3 AS electronic,
    i.practitioner_type <> 'MATRONA' AS not_midwife,
    p.doctor_id <> i.member_id AS not_self_issued,
    i.dx_group <> 'PSIQUIATRICAS' OR i.days_requested <= 15 AS psychiatric_limit
FROM {{capped_intake}} i
JOIN predictions p ON i.folio_no::TEXT || i.member_id = p.folio_no::TEXT || p.member_id
