WITH runs (run_stamp, run_date, cutoff_date) AS (
    VALUES
        ('20240126_070000', DATE '2024-01-26', DATE '2024-01-25'),
        ('20240129_230509', DATE '2024-01-29', DATE '2024-01-26'),
        ('20240305_070000', DATE '2024-03-05', DATE '2024-03-04')
)
SELECT run_stamp, run_date, 'reporte_' || run_stamp AS report_name, count(final_signal) AS row_count
FROM runs
LEFT JOIN {{report_candidates}} c
    ON received_date >= cutoff_date AND abs(credit + date_diff('month', valid_from, run_date)) > 2
GROUP BY run_stamp, run_date
