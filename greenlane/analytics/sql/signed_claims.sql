SELECT *
FROM predictions
WHERE folio_no IS NOT NULL
    AND member_id IS NOT NULL
    AND doctor_id IS NOT NULL
    AND scored_at IS NOT NULL
