SELECT
    scored_month,
    row_number() OVER (PARTITION BY scored_month ORDER BY claims DESC, doctor_id)::INT AS place,
    doctor_id,
    claims,
    red_claims,
    self_issued,
    claims / sum(claims) OVER (PARTITION BY scored_month) AS claim_share
FROM (
    SELECT
        date_trunc('month', scored_at)::DATE AS scored_month,
        doctor_id,
        count(DISTINCT (folio_no, member_id)) AS claims,
        count(DISTINCT (folio_no, member_id)) FILTER (model_signal = 'ROJO') AS red_claims,
        count(DISTINCT (folio_no, member_id)) FILTER (member_id = doctor_id) AS self_issued
    FROM {{signed_claims}}
    GROUP BY ALL
)
QUALIFY place <= 20
