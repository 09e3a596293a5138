SELECT DISTINCT *, received_at::DATE AS received_date
FROM intake
WHERE folio_no IS NOT NULL AND member_id IS NOT NULL AND received_at IS NOT NULL
