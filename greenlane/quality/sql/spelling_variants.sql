WITH cells (column_name, spelling) AS (
    SELECT 'model_signal', model_signal FROM predictions
    UNION ALL
    SELECT
        unnest(['continuation', 'practitioner_type', 'dx_group', 'dx_code']),
        unnest([continuation, practitioner_type, dx_group, dx_code])
    FROM intake
),
tested (column_name, meant, effect) AS (
    VALUES
        ('model_signal', 'VERDE', 'rejects'),
        ('continuation', 'N', 'rejects'),
        ('practitioner_type', 'MATRONA', 'admits'),
        ('dx_group', 'PSIQUIATRICAS', 'admits')
    UNION ALL
    SELECT 'dx_code', dx_code, 'admits' FROM {{diagnosis_caps}}
)
SELECT column_name, spelling, meant, effect, count(*) AS row_count
FROM cells
JOIN tested USING (column_name)
WHERE spelling <> meant AND trim(split_part(strip_accents(upper(spelling)), '.', 1), ' ') = meant
GROUP BY ALL
