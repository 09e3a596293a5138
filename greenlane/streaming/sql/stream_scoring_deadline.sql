SELECT
    i.folio_no,
    i.member_id,
    i.received_at,
    min(p.scored_at) AS first_scored_at,
    first_scored_at IS NULL AS missed
FROM intake i
LEFT JOIN predictions p
    ON p.folio_no = i.folio_no
    AND p.member_id = i.member_id
    AND p.scored_at BETWEEN i.received_at AND i.received_at + INTERVAL 24 HOUR
WHERE i.folio_no IS NOT NULL AND i.member_id IS NOT NULL AND i.received_at IS NOT NULL
GROUP BY i.folio_no, i.member_id, i.received_at
