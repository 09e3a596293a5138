-- Every (contract, beneficiary) pair of a member, with its tenure on the day of the snapshot.
SELECT
    c.member_id,
    c.valid_from,
    coalesce(b.credited_months, 0) AS credit,
    credit + date_diff('month', c.valid_from, DATE '2024-01-29') AS tenure_months
FROM contracts c
LEFT JOIN beneficiaries b ON b.member_id = c.member_id
