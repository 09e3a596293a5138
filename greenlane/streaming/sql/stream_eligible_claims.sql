SELECT *
FROM {{eligible_claims}}
