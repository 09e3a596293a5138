WITH links (child_table, parent_table) AS (
    VALUES
        ('intake', 'leaves'), ('revisions', 'leaves'), ('revisions', 'causes'),
        ('leaves', 'causes'), ('intake', 'contracts'), ('intake', 'beneficiaries')
),
children (child_table, parent_table, child_key, matches) AS (
    SELECT 'intake', 'leaves', first_leave_id,
        (SELECT count(*) FROM leaves p WHERE p.leave_id = c.first_leave_id)
    FROM intake c
    UNION ALL
    SELECT 'revisions', 'leaves', leave_id,
        (SELECT count(*) FROM leaves p WHERE p.leave_id = c.leave_id)
    FROM revisions c
    UNION ALL
    SELECT 'revisions', 'causes', cause_code,
        (SELECT count(*) FROM causes p WHERE p.cause_code = c.cause_code)
    FROM revisions c
    UNION ALL
    SELECT 'leaves', 'causes', cause_code,
        (SELECT count(*) FROM causes p WHERE p.cause_code = c.cause_code)
    FROM leaves c
    UNION ALL
    SELECT 'intake', 'contracts', member_id,
        (SELECT count(*) FROM contracts p WHERE p.member_id = c.member_id)
    FROM intake c
    UNION ALL
    SELECT 'intake', 'beneficiaries', member_id,
        (SELECT count(*) FROM beneficiaries p WHERE p.member_id = c.member_id)
    FROM intake c
)
SELECT
    child_table,
    parent_table,
    count(matches) AS child_rows,
    count(matches) - count(child_key) AS null_keys,
    count(child_key) FILTER (matches = 0) AS orphans,
    count(*) FILTER (matches > 1) AS multiplied,
    coalesce(sum(if(matches = 0, 1, matches)), 0)::BIGINT AS joined_rows
FROM links
LEFT JOIN children USING (child_table, parent_table)
GROUP BY child_table, parent_table
