SELECT
    i.folio_no, i.member_id, i.first_leave_id, r.leave_id IS NOT NULL AS has_revision,
    r.entered_at, r.justification, r.cause_code, r.cause_label, r.cause_label2
FROM intake i
LEFT JOIN (SELECT * FROM {{ranked_revisions}} WHERE revision_no = 1) r
    ON r.leave_id = i.first_leave_id
