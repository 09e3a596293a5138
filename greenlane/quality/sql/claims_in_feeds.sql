SELECT
    folio_no,
    member_id,
    coalesce(p.row_count, 0) AS prediction_rows,
    coalesce(i.row_count, 0) AS intake_rows,
    least(p.seen_at, i.seen_at) AS first_seen_at
FROM (
    SELECT folio_no, member_id, count(*) AS row_count, min(scored_at) AS seen_at
    FROM predictions
    GROUP BY ALL
) p
FULL JOIN (
    SELECT folio_no, member_id, count(*) AS row_count, min(received_at) AS seen_at
    FROM intake
    GROUP BY ALL
) i USING (folio_no, member_id)
WHERE folio_no IS NOT NULL AND member_id IS NOT NULL
