WITH timed AS (
    SELECT *, make_timestamp(epoch_us(event_time))::DATE AS event_day,
           epoch_us(event_time) // 1000000 AS event_second
    FROM stored_events
    WHERE event_time IS NOT NULL
), gaps AS (
    SELECT *, min(event_day) OVER (PARTITION BY course_id, user_id) AS first_day,
           lead(event_second) OVER (PARTITION BY event_day, course_id, user_id, session_id
                                    ORDER BY event_time, uuid) - event_second AS gap
    FROM timed
)
SELECT event_day, course_id, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT nullif(session_id, '')) AS session_count,
       count(DISTINCT user_id) FILTER (event_day = first_day) AS new_users,
       coalesce(sum(gap) FILTER (event_type = 'play_video'), 0)::BIGINT AS play_time
FROM gaps
GROUP BY event_day, course_id
