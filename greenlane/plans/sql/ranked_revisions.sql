SELECT
    leave_id,
    row_number() OVER (
        PARTITION BY leave_id
        ORDER BY entered_at, justification, cause_code, cause_label, cause_label2
    )::INT AS revision_no,
    entered_at, justification, cause_code, cause_label, cause_label2
FROM (
    SELECT DISTINCT * FROM revisions LEFT JOIN causes USING (cause_code) WHERE leave_id IS NOT NULL
)
