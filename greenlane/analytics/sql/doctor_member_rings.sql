WITH RECURSIVE links AS (
    SELECT doctor_id, member_id
    FROM predictions
    WHERE model_signal = 'ROJO' AND doctor_id IS NOT NULL AND member_id IS NOT NULL
    GROUP BY doctor_id, member_id
    HAVING count(DISTINCT folio_no) >= 2
),
edges (from_role, from_id, to_role, to_id) AS (
    SELECT 'doctor', doctor_id, 'member', member_id FROM links
    UNION ALL
    SELECT 'member', member_id, 'doctor', doctor_id FROM links
),
reached (person_role, person_id, doctor_id) AS (
    SELECT 'doctor', doctor_id, doctor_id FROM links
    UNION
    SELECT to_role, to_id, doctor_id
    FROM reached
    JOIN edges ON from_role = person_role AND from_id = person_id
)
SELECT
    *,
    count(*) FILTER (person_role = 'doctor') OVER (PARTITION BY ring_id) AS ring_doctors,
    count(*) FILTER (person_role = 'member') OVER (PARTITION BY ring_id) AS ring_members
FROM (SELECT person_role, person_id, min(doctor_id) AS ring_id FROM reached GROUP BY ALL)
