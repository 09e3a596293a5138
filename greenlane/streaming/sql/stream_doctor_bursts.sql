WITH paused AS (
    SELECT
        *,
        scored_at > lag(scored_at) OVER (PARTITION BY doctor_id ORDER BY scored_at)
            + INTERVAL 60 MINUTE AS after_pause
    FROM {{signed_claims}}
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY doctor_id ORDER BY scored_at) AS burst_no
    FROM paused
)
SELECT
    doctor_id,
    min(scored_at) AS burst_start,
    max(scored_at) AS burst_end,
    count(DISTINCT (folio_no, member_id)) AS claims
FROM numbered
GROUP BY doctor_id, burst_no
HAVING claims >= 3
