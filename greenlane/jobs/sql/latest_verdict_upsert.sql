SELECT folio_no, member_id, model_signal, risk_score, scored_at
FROM predictions
WHERE folio_no IS NOT NULL AND member_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY folio_no, member_id
    ORDER BY scored_at DESC NULLS LAST, risk_score DESC NULLS LAST, model_signal NULLS LAST
) = 1
