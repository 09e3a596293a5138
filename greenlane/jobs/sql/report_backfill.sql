SELECT run_date, member_id, folio, operator_name, first_leave_id, form_code, final_signal
FROM (SELECT *, received_date + unnest([0, 1, 2, 3]) AS run_date FROM {{report_candidates}})
WHERE isodow(run_date) <= 5
    AND run_date - received_date <= if(isodow(run_date) = 1, 3, 1)
    AND abs(credit + date_diff('month', valid_from, run_date)) > 2
