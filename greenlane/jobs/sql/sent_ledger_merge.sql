SELECT
    first_leave_id,
    min(run_date) AS first_run_date,
    max(run_date) AS last_run_date,
    count(DISTINCT run_date) AS runs,
    count(*) AS report_rows
FROM {{report_backfill}}
GROUP BY first_leave_id
