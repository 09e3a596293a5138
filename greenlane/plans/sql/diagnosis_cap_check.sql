SELECT folio_no, member_id, dx_code, days_requested, max_days, within_diagnosis_cap AS passes
FROM {{capped_intake}}
