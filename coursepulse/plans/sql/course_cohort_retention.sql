WITH weekly AS (
    SELECT course_id, user_id,
           date_trunc('week', make_timestamp(epoch_us(event_time)))::DATE AS monday,
           min(monday) OVER (PARTITION BY course_id, user_id) AS cohort_week
    FROM stored_events
    WHERE event_time IS NOT NULL
), sized AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY course_id, cohort_week) AS cohort_size
    FROM weekly
)
SELECT course_id, cohort_week, ((monday - cohort_week) // 7)::INT AS week_no,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM sized
GROUP BY course_id, cohort_week, week_no, cohort_size
