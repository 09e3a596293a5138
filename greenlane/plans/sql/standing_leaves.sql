SELECT *
FROM leaves
WHERE decision_code <> 2 AND status_code NOT IN (8, 12, 13, 15)
