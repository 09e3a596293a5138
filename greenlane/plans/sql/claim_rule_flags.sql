SELECT
    folio_no, member_id, green_signal, recently_received, first_leave, allowed_type,
    short_duration, electronic, not_midwife, not_self_issued, psychiatric_limit
FROM {{matched_claims}}
