WITH received AS (
    SELECT received_at::DATE AS received_date FROM intake WHERE received_at IS NOT NULL
),
runs AS (
    SELECT DISTINCT
        received_date AS run_date,
        received_date - if(isodow(received_date) = 1, 3, 1) AS cutoff_date
    FROM received
)
SELECT
    run_date,
    cutoff_date,
    count(*) AS window_rows,
    count(*) FILTER (received_date <= run_date) AS rows_by_run_date,
    count(*) FILTER (received_date = run_date) AS received_rows
FROM runs
JOIN received ON received_date >= cutoff_date
GROUP BY run_date, cutoff_date
