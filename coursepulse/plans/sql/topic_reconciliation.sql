WITH records AS (
    SELECT DISTINCT topic, partition_id, record_offset,
           course_id, user_id, session_id, event_type, event_time
    FROM (SELECT 'user' AS topic, * FROM user_accepted
          UNION ALL SELECT 'course', * FROM course_accepted
          UNION ALL SELECT 'video', * FROM video_accepted)
    WHERE course_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
      AND event_time IS NOT NULL
)
SELECT course_id, user_id, session_id, event_type, event_time,
       count(*) FILTER (topic = 'user') AS user_records,
       count(*) FILTER (topic = 'course') AS course_records,
       count(*) FILTER (topic = 'video') AS video_records
FROM records
GROUP BY course_id, user_id, session_id, event_type, event_time
HAVING user_records = 0 OR course_records = 0
    OR (video_records > 0) != regexp_matches(event_type, '[Vv][Ii][Dd][Ee][Oo]')
