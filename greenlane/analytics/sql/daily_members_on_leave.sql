WITH absences AS {{days_on_leave}},
calendar AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS calendar_date
    FROM (SELECT min(calendar_date) AS first_day, max(calendar_date) AS last_day FROM absences)
)
SELECT
    calendar_date,
    count(leave_id) AS running_leaves,
    count(DISTINCT member_id) AS absent_members,
    count(*) FILTER (approved_from = calendar_date) AS starting_leaves
FROM calendar
LEFT JOIN absences USING (calendar_date)
GROUP BY calendar_date
