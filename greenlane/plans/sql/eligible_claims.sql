SELECT member_id, folio, operator_name, first_leave_id, form_code, final_signal
FROM {{report_candidates}}
WHERE received_date >= DATE '2024-01-26'
    AND abs(credit + date_diff('month', valid_from, DATE '2024-01-29')) > 2
