SELECT * EXCLUDE (claimant_id)
FROM {{claims_reported_then}}
