WITH records AS (
    SELECT DISTINCT partition_id, record_offset, course_id, user_id, event_type, event_second
    FROM video_accepted
), plays AS (
    SELECT *,
           row_number() OVER viewer AS event_no,
           lag(event_type) OVER viewer IS DISTINCT FROM 'play_video' AS opens,
           lead(event_second) OVER viewer AS next_second,
           nullif(lead(event_type) OVER viewer, 'play_video') AS closer
    FROM records
    WINDOW viewer AS (
        PARTITION BY course_id, user_id, partition_id ORDER BY event_second, record_offset)
    QUALIFY event_type = 'play_video'
), numbered AS (
    SELECT *,
           count(*) FILTER (opens)
               OVER (PARTITION BY course_id, user_id, partition_id ORDER BY event_no) AS interval_no
    FROM plays
)
SELECT course_id, user_id, partition_id, interval_no, min(event_second) AS start_second,
       max(coalesce(next_second, event_second)) AS end_second, count(*) AS play_events,
       max(closer) AS closed_by
FROM numbered
GROUP BY course_id, user_id, partition_id, interval_no
