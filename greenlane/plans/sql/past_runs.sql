-- Every run that can consider a claim, or be the first to see a change or an action.
SELECT DISTINCT run_date, run_date + TIME '07:00:00' AS run_time
FROM (
    SELECT moment::DATE + unnest([0, 1, 2, 3]) AS run_date
    FROM (
        SELECT received_at AS moment FROM intake
        UNION SELECT known_at FROM leave_changes
        UNION SELECT recorded_at FROM actions
    )
)
WHERE isodow(run_date) <= 5
