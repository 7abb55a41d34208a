WITH commits AS (
    SELECT partition_id, last(next_offset ORDER BY commit_time, next_offset) AS next_offset
    FROM offset_commits
    WHERE job_name = 'event_table' AND topic = 'course_topic'
    GROUP BY partition_id
), starts AS (
    SELECT partition_id,
           CASE WHEN next_offset <= max(record_offset) + 1 THEN next_offset
                ELSE min(record_offset) END AS start_offset
    FROM course_topic
    LEFT JOIN commits USING (partition_id)
    GROUP BY partition_id, next_offset
), appended AS (
    SELECT DISTINCT partition_id, record_offset, course_id, user_id, event_time
    FROM course_accepted
    JOIN starts USING (partition_id)
    WHERE record_offset >= start_offset
)
SELECT course_id, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
       count(DISTINCT user_id) AS user_count, make_timestamp(max(micros)) AS last_event_time
FROM (SELECT course_id, user_id, epoch_us(event_time) AS micros, false AS is_new FROM stored_events
      UNION ALL
      SELECT course_id, user_id, epoch_us(event_time), true FROM appended)
GROUP BY course_id
