SELECT
    folio_no,
    member_id,
    if(intake_rows > 0, 'not_scored', 'not_received') AS problem,
    greatest(intake_rows, prediction_rows) AS row_count,
    first_seen_at
FROM {{claims_in_feeds}}
WHERE least(intake_rows, prediction_rows) = 0
