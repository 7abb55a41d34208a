WITH records AS (
    SELECT DISTINCT partition_id, record_offset, course_id, user_id, event_type, event_second
    FROM video_accepted
)
SELECT partition_id, record_offset, course_id, user_id, row_number() OVER viewer AS event_no,
       event_type, event_second, event_type = 'play_video' AS playing,
       lead(event_second) OVER viewer - event_second AS seconds_to_next
FROM records
WINDOW viewer AS (PARTITION BY course_id, user_id, partition_id ORDER BY event_second, record_offset)
