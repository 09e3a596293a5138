WITH changes AS (
    FROM leave_changes WHERE leave_id IS NOT NULL AND known_at IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(known_at::DATE), max(known_at::DATE), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM changes
),
waits AS (
    SELECT calendar_date, leave_id
    FROM calendar
    JOIN changes ON known_at::DATE <= calendar_date
    QUALIFY decision_code IS NULL AND 1 = row_number() OVER (
        PARTITION BY calendar_date, leave_id ORDER BY known_at DESC, change_id DESC
    )
),
runs AS (
    SELECT
        *,
        calendar_date - (row_number() OVER (PARTITION BY leave_id ORDER BY calendar_date))::INT AS run
    FROM waits
),
queues AS (
    SELECT calendar_date, count(*) AS n, count(*) FILTER (age = 0) AS entered, list(age ORDER BY age) AS ages
    FROM (SELECT *, calendar_date - min(calendar_date) OVER (PARTITION BY leave_id, run) AS age FROM runs)
    GROUP BY calendar_date
),
departures AS (
    SELECT last_day + 1 AS calendar_date, count(*) AS cleared
    FROM (SELECT max(calendar_date) AS last_day FROM runs GROUP BY leave_id, run)
    GROUP BY last_day
)
SELECT
    calendar_date,
    coalesce(n, 0) AS waiting,
    coalesce(entered, 0) AS entered,
    coalesce(cleared, 0) AS cleared,
    ages[(n + 1) // 2]::INT AS median_age,
    ages[(9 * n + 9) // 10]::INT AS p90_age
FROM calendar
LEFT JOIN queues USING (calendar_date)
LEFT JOIN departures USING (calendar_date)
