SELECT
    member_id,
    min(calendar_date) AS episode_start,
    max(calendar_date) AS episode_end,
    count(DISTINCT calendar_date)::INT AS episode_days,
    count(DISTINCT leave_id) AS leave_count,
    count(*) AS approved_days
FROM (
    SELECT
        *,
        calendar_date - dense_rank() OVER (PARTITION BY member_id ORDER BY calendar_date)::INT
            AS episode
    FROM {{days_on_leave}}
)
GROUP BY member_id, episode
