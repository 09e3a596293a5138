SELECT
    leave_id,
    employer_id,
    CASE
        WHEN remark IS NULL THEN 'no_remark'
        WHEN starts_with(upper(remark), 'NO TRAMITADA POR') THEN 'not_processed'
        WHEN starts_with(upper(remark), 'RECHAZADA POR EL EMPLEADOR') THEN 'rejected'
        ELSE 'accepted'
    END AS remark_kind
FROM leaves
