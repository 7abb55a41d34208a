WITH RECURSIVE steps (step_no, event_type) AS (
    VALUES (1, 'enroll'), (2, 'play_video'), (3, 'submit_answer'), (4, 'complete_course')
), reached AS (
    SELECT course_id, user_id, 1 AS step_no, min(event_time) AS moment
    FROM stored_events
    WHERE event_type = 'enroll' AND event_time IS NOT NULL
    GROUP BY course_id, user_id
    UNION ALL
    SELECT course_id, user_id, steps.step_no, min(event_time)
    FROM reached
    JOIN steps ON steps.step_no = reached.step_no + 1
    JOIN stored_events USING (course_id, user_id, event_type)
    WHERE event_time > moment
    GROUP BY course_id, user_id, steps.step_no
), wanted AS (
    SELECT course_id, unnest([1, 2, 3, 4]) AS step_no
    FROM (SELECT DISTINCT course_id FROM stored_events)
)
SELECT course_id, step_no, event_type, count(user_id) AS user_count,
       user_count / nullif(lag(user_count) OVER (PARTITION BY course_id ORDER BY step_no), 0)
           AS conversion
FROM wanted
JOIN steps USING (step_no)
LEFT JOIN reached USING (course_id, step_no)
GROUP BY course_id, step_no, event_type
