SELECT
    i.*,
    caps.max_days,
    CASE
        WHEN caps.max_days IS NOT NULL THEN i.days_requested <= caps.max_days
        WHEN i.dx_code IS NOT NULL THEN true
    END AS within_diagnosis_cap
FROM intake i
LEFT JOIN {{diagnosis_caps}} caps ON caps.dx_code = i.dx_code
