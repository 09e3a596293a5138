SELECT generate_subscripts(names, 1)::INT AS rule_no, unnest(names) AS rule_name
FROM (
    SELECT [
        'no_blocking_action', 'green_signal', 'no_adverse_predecessor', 'recently_received',
        'first_leave', 'allowed_type', 'short_duration', 'electronic', 'not_midwife',
        'enough_tenure', 'not_self_issued', 'psychiatric_limit', 'employer_accepted',
        'contract_in_force', 'no_overlap', 'within_diagnosis_cap'
    ] AS names
)
