WITH entries AS (
    SELECT DISTINCT leave_id, entered_at, cause_code
    FROM revisions
    WHERE leave_id IS NOT NULL AND entered_at IS NOT NULL AND cause_code IS NOT NULL
),
revised AS (
    SELECT
        first(cause_code ORDER BY entered_at, cause_code) AS first_cause,
        last(cause_code ORDER BY entered_at, cause_code) AS last_cause,
        count(*) AS entry_count,
        (epoch_us(max(entered_at)) - epoch_us(min(entered_at))) / 3.6e9 AS elapsed
    FROM entries
    GROUP BY leave_id
    HAVING count(*) >= 2
)
SELECT
    first_cause,
    last_cause,
    count(*) AS leave_count,
    sum(entry_count)::BIGINT AS entry_count,
    avg(elapsed) AS mean_hours
FROM revised
GROUP BY first_cause, last_cause
