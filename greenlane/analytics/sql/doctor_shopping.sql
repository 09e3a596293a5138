WITH visits AS (
    SELECT DISTINCT member_id, doctor_id, min(scored_at)::DATE AS visit_date
    FROM {{signed_claims}}
    GROUP BY member_id, folio_no, doctor_id
),
counts AS (
    SELECT
        member_id,
        count(DISTINCT v.doctor_id) FILTER (d.visit_date - v.visit_date BETWEEN 0 AND 29)
            AS peak_doctors,
        d.visit_date AS peak_date,
        count(DISTINCT v.doctor_id) AS total_doctors
    FROM (SELECT DISTINCT member_id, visit_date FROM visits) d
    JOIN visits v USING (member_id)
    GROUP BY member_id, d.visit_date
)
SELECT *
FROM counts
WHERE peak_doctors >= 3
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY peak_doctors DESC, peak_date) = 1
