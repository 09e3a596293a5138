SELECT
    leave_id, entered_at, justification, cause_code,
    count(*) OVER (PARTITION BY leave_id) AS rows_seen
FROM revisions
WHERE leave_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY leave_id ORDER BY entered_at, justification, cause_code) = 1
