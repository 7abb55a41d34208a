WITH reach AS (
    SELECT *, unnest(range(28))::INT AS age
    FROM (SELECT DISTINCT course_id, user_id, make_timestamp(epoch_us(event_time))::DATE AS active_day
          FROM stored_events
          WHERE event_time IS NOT NULL)
)
SELECT course_id, active_day + age AS event_day,
       count(DISTINCT user_id) FILTER (age < 1) AS users_1d,
       count(DISTINCT user_id) FILTER (age < 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM reach
GROUP BY course_id, event_day
