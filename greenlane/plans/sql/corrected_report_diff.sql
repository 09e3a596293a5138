WITH verdicts AS (
    SELECT
        folio_no,
        member_id,
        len(failures) = 0 AS on_original,
        list_has_all(['employer_accepted', 'contract_in_force', 'enough_tenure'], failures)
            AND scored_member_id = member_id
            AND remark_kind IN ('accepted', 'no_remark')
            AND cover IN ('covered', 'open_ended')
            AND member_id IN (SELECT member_id FROM {{cover_combinations}} WHERE tenure_months > 2)
            AS on_corrected
    FROM {{judged_claims}}
)
SELECT
    folio_no,
    member_id,
    CASE
        WHEN NOT bool_or(on_original) THEN 'gained'
        WHEN bool_or(on_corrected) THEN 'kept'
        ELSE 'lost'
    END AS outcome
FROM verdicts
WHERE on_original OR on_corrected
GROUP BY folio_no, member_id
