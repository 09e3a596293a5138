WITH last_runs AS (
    SELECT
        folio_no,
        member_id,
        max(received_at::DATE + CASE isodow(received_at) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END)
            AS last_run_date
    FROM {{matched_claims}}
    WHERE first_leave AND short_duration AND not_midwife AND psychiatric_limit
        AND within_diagnosis_cap AND contains(lower(reviewer), 'autvis') IS NOT TRUE
    GROUP BY folio_no, member_id
),
late AS (
    SELECT r.folio_no, r.member_id, last_run_date, min(scored_at) AS first_green_at
    FROM last_runs r
    JOIN predictions p ON r.folio_no::TEXT || r.member_id = p.folio_no::TEXT || p.member_id
    WHERE model_signal = 'VERDE' AND leave_type IN (1, 7) AND channel_code = 3
    GROUP BY ALL
    HAVING first_green_at > last_run_date + TIME '07:00:00'
)
SELECT
    *,
    EXISTS (
        FROM {{judged_claims}} j
        JOIN {{cover_combinations}} t ON t.member_id = j.member_id
        WHERE j.folio_no = late.folio_no AND j.member_id = late.member_id
            AND list_has_all(['recently_received', 'enough_tenure'], j.failures)
            AND abs(t.credit + date_diff('month', t.valid_from, late.last_run_date)) > 2
    ) AS would_be_eligible
FROM late
