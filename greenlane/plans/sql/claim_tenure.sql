SELECT
    i.folio_no,
    i.member_id,
    b.credited_months,
    c.valid_from,
    coalesce(b.credited_months, 0) + date_diff('month', c.valid_from, DATE '2024-01-29')
        AS tenure_months,
    abs(tenure_months) > 2 AS passes
FROM intake i
LEFT JOIN beneficiaries b ON b.member_id = i.member_id
LEFT JOIN contracts c ON c.member_id = i.member_id
