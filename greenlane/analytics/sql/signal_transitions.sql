WITH steps AS (
    SELECT
        folio_no,
        member_id,
        model_signal AS from_signal,
        lead(model_signal) OVER (PARTITION BY folio_no, member_id ORDER BY scored_at, model_signal)
            AS to_signal
    FROM (SELECT DISTINCT folio_no, member_id, scored_at, model_signal FROM predictions)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    from_signal,
    to_signal,
    count(*) AS transitions,
    count(DISTINCT (folio_no, member_id)) AS claims,
    count(*) / sum(count(*)) OVER (PARTITION BY from_signal) AS from_share
FROM steps
WHERE to_signal IS NOT NULL
GROUP BY from_signal, to_signal
