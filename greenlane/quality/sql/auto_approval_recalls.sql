WITH claims AS (
    SELECT folio_no, member_id, min(received_at) AS received_at
    FROM intake
    WHERE folio_no IS NOT NULL AND contains(lower(reviewer), 'autvis')
    GROUP BY folio_no, member_id
)
SELECT folio_no, member_id, received_at, recorded_at, action_code
FROM claims
JOIN {{blocking_actions}} a USING (member_id)
WHERE recorded_at > received_at AND recorded_at <= received_at + INTERVAL 90 DAY
QUALIFY row_number() OVER (PARTITION BY folio_no, member_id ORDER BY recorded_at, action_code) = 1
