WITH scores AS (
    SELECT
        date_trunc('week', scored_at)::DATE AS week_start,
        scored_at < TIMESTAMP '2023-10-02 00:00:00' AS in_baseline,
        risk_score,
        least(floor(risk_score * 10), 9) AS score_bin
    FROM predictions
    WHERE scored_at IS NOT NULL AND isfinite(risk_score) AND risk_score BETWEEN 0 AND 1
),
bins AS (
    SELECT
        week_start,
        count(*) AS scored_rows,
        avg(risk_score) AS mean_score,
        unnest(range(10)) AS number
    FROM scores
    GROUP BY week_start
),
shares AS (
    SELECT
        *,
        (
            SELECT count(*) + 0.5::DOUBLE
            FROM scores s
            WHERE s.week_start = bins.week_start AND score_bin = number
        ) / (scored_rows + 5) AS of_week,
        (SELECT count(*) + 0.5::DOUBLE FROM scores WHERE in_baseline AND score_bin = number)
            / (SELECT count(*) + 5 FROM scores WHERE in_baseline) AS of_baseline
    FROM bins
)
SELECT
    week_start,
    scored_rows,
    mean_score,
    sum((of_week - of_baseline) * ln(of_week / of_baseline)) AS psi
FROM shares
GROUP BY ALL
