SELECT *
FROM {{overlapping_leaves}}
