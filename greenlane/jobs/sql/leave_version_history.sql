WITH counted AS (
    SELECT *, (decision_code, status_code, approved_from, approved_to, cause_code) AS state
    FROM leave_changes
    WHERE leave_id IS NOT NULL AND known_at IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY leave_id, known_at)
),
openings AS (
    FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY leave_id ORDER BY known_at)
)
SELECT
    leave_id,
    (row_number() OVER in_order)::INT AS version_no,
    known_at AS known_from,
    lead(known_at) OVER in_order AS known_until,
    decision_code, status_code, approved_from, approved_to, cause_code
FROM openings
WINDOW in_order AS (PARTITION BY leave_id ORDER BY known_at)
