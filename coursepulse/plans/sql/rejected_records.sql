WITH classified AS (
    SELECT 'user_topic' AS topic, *, CASE WHEN user_id IS NULL THEN 'user_id' END AS invalid
    FROM user_decoded
    UNION ALL
    SELECT 'course_topic', *,
           CASE WHEN course_id IS NULL THEN 'course_id' WHEN user_id IS NULL THEN 'user_id'
                WHEN session_id IS NULL THEN 'session_id' WHEN event_type IS NULL THEN 'event_type'
                WHEN event_time IS NULL THEN 'event_time' END
    FROM course_decoded
    UNION ALL
    SELECT 'video_topic', *,
           CASE WHEN course_id IS NULL THEN 'course_id' WHEN user_id IS NULL THEN 'user_id'
                WHEN event_type IS NULL THEN 'event_type'
                WHEN event_time IS NULL THEN 'event_time' END
    FROM video_decoded
)
SELECT DISTINCT topic, partition_id, record_offset,
       CASE WHEN record_value IS NULL THEN 'null_value'
            WHEN payload IS NULL THEN 'not_object'
            WHEN NOT list_contains(names, invalid) THEN 'missing'
            WHEN kinds[list_position(names, invalid)] != 'VARCHAR' THEN 'not_string'
            ELSE 'bad_format' END AS reason,
       CASE WHEN payload IS NOT NULL THEN invalid END AS field_name,
       record_key, record_value
FROM classified
WHERE invalid IS NOT NULL
