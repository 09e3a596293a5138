SELECT member_id, folio, operator_name, first_leave_id, form_code, final_signal, count(*) AS copies
FROM {{eligible_claims}}
GROUP BY ALL
