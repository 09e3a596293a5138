WITH sound AS (SELECT * FROM contracts WHERE valid_from <= valid_to),
gaps AS (
    SELECT ended.member_id, ended.valid_to + 1 AS gap_start, min(later.valid_from) - 1 AS gap_end
    FROM sound ended
    JOIN sound later ON later.member_id = ended.member_id AND later.valid_to > ended.valid_to
    GROUP BY ALL
    HAVING gap_end >= gap_start
)
SELECT
    *,
    (gap_end - gap_start + 1)::INT AS gap_days,
    (
        SELECT count(*)
        FROM leaves l
        WHERE l.member_id = gaps.member_id AND l.issue_date BETWEEN gap_start AND gap_end
    ) AS leaves_issued
FROM gaps
