SELECT
    folio_no,
    member_id,
    first_leave_id,
    coalesce(array_to_string(failures, ','), '') AS failed_rules,
    len(failures) = 0 AS eligible
FROM {{judged_claims}}
