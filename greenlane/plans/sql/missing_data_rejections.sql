SELECT
    folio_no, member_id, first_leave_id, operator_name,
    array_to_string(unknowns, ',') AS unknown_rules
FROM {{judged_claims}}
WHERE len(unknowns) > 0 AND failures = unknowns
