WITH jobs (job_name, topic, fallback) AS (
    VALUES ('active_users', 'user_topic', 'latest'),
           ('active_users_in_course', 'course_topic', 'latest'),
           ('event_types_count', 'course_topic', 'latest'),
           ('event_types_count_in_course', 'course_topic', 'latest'),
           ('course_played_time', 'video_topic', 'latest'),
           ('event_table', 'course_topic', 'earliest'),
           ('raw_archive', 'course_topic', 'earliest')
), commits AS (
    SELECT job_name, topic, partition_id,
           last(next_offset ORDER BY commit_time, next_offset) AS next_offset
    FROM offset_commits
    GROUP BY job_name, topic, partition_id
), bounds AS (
    SELECT topic, partition_id, min(record_offset) AS lowest, max(record_offset) + 1 AS beyond
    FROM all_topics
    GROUP BY topic, partition_id
), starts AS (
    SELECT job_name, topic, partition_id,
           CASE WHEN next_offset BETWEEN lowest AND beyond THEN 'committed' ELSE fallback END AS origin,
           CASE origin WHEN 'committed' THEN next_offset WHEN 'earliest' THEN lowest ELSE beyond END
               AS start_offset
    FROM jobs
    JOIN bounds USING (topic)
    LEFT JOIN commits USING (job_name, topic, partition_id)
)
SELECT job_name, partition_id, start_offset, origin,
       count(DISTINCT record_offset) FILTER (record_offset >= start_offset) AS pending_records,
       make_timestamp(min(epoch_us(arrival_time)) FILTER (record_offset >= start_offset))
           AS oldest_pending
FROM starts
JOIN all_topics USING (topic, partition_id)
GROUP BY job_name, partition_id, start_offset, origin
