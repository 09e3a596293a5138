SELECT
    folio_no,
    member_id,
    folio_no::TEXT || member_id AS joined_key,
    count(*) OVER (PARTITION BY joined_key) AS pairs_sharing,
    prediction_rows,
    intake_rows
FROM {{claims_in_feeds}}
QUALIFY pairs_sharing > 1
