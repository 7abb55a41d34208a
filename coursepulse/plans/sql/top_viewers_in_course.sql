WITH gaps AS (
    SELECT *, epoch_us(event_time) // 1000000 AS event_second,
           lead(event_second) OVER (PARTITION BY course_id, user_id, session_id
                                    ORDER BY event_time, uuid) - event_second AS gap
    FROM stored_events
    WHERE event_time IS NOT NULL
), viewers AS (
    SELECT course_id, user_id, (sum(gap) FILTER (event_type = 'play_video'))::BIGINT AS play_time
    FROM gaps
    GROUP BY course_id, user_id
    HAVING play_time > 0
)
SELECT course_id,
       (row_number() OVER (PARTITION BY course_id ORDER BY play_time DESC, user_id))::INT AS place,
       user_id, play_time, play_time / sum(play_time) OVER (PARTITION BY course_id) AS course_share
FROM viewers
QUALIFY place <= 10
