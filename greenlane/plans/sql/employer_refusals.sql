SELECT
    employer_id,
    count(*) AS leave_count,
    count(*) FILTER (remark_kind = 'not_processed') AS not_processed,
    count(*) FILTER (remark_kind = 'rejected') AS rejected,
    count(*) FILTER (remark_kind = 'no_remark') AS no_remark,
    count(*) FILTER (remark_kind = 'accepted') AS accepted
FROM {{remark_kinds}}
GROUP BY employer_id
