WITH cells (table_name, column_name, cell) AS (
    SELECT 'leaves', * FROM (SELECT COLUMNS(*)::TEXT FROM leaves)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'intake', * FROM (SELECT COLUMNS(*)::TEXT FROM intake)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'predictions', * FROM (SELECT COLUMNS(*)::TEXT FROM predictions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'revisions', * FROM (SELECT COLUMNS(*)::TEXT FROM revisions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'causes', * FROM (SELECT COLUMNS(*)::TEXT FROM causes)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'beneficiaries', * FROM (SELECT COLUMNS(*)::TEXT FROM beneficiaries)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'contracts', * FROM (SELECT COLUMNS(*)::TEXT FROM contracts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'actions', * FROM (SELECT COLUMNS(*)::TEXT FROM actions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
whole_rows (table_name, different_rows) AS (
    SELECT 'leaves', count(*) FROM (SELECT DISTINCT * FROM leaves)
    UNION ALL
    SELECT 'intake', count(*) FROM (SELECT DISTINCT * FROM intake)
    UNION ALL
    SELECT 'predictions', count(*) FROM (SELECT DISTINCT * FROM predictions)
    UNION ALL
    SELECT 'revisions', count(*) FROM (SELECT DISTINCT * FROM revisions)
    UNION ALL
    SELECT 'causes', count(*) FROM (SELECT DISTINCT * FROM causes)
    UNION ALL
    SELECT 'beneficiaries', count(*) FROM (SELECT DISTINCT * FROM beneficiaries)
    UNION ALL
    SELECT 'contracts', count(*) FROM (SELECT DISTINCT * FROM contracts)
    UNION ALL
    SELECT 'actions', count(*) FROM (SELECT DISTINCT * FROM actions)
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    row_count - different_rows AS surplus_rows
FROM whole_rows
JOIN information_schema.columns USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, different_rows
