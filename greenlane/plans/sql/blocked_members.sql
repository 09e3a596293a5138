SELECT
    member_id,
    array_to_string(list_sort(list(DISTINCT action_code)), ',') AS blocking_codes,
    (SELECT count(*) FROM intake i WHERE i.member_id = a.member_id) AS intake_rows
FROM {{blocking_actions}} a
GROUP BY member_id
