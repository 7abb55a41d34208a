WITH expected AS (
    SELECT DISTINCT partition_id, record_offset, course_id, record_value, arrival_time
    FROM course_accepted
    WHERE regexp_matches(event_type, '[Vv][Ii][Dd][Ee][Oo]')
)
SELECT expected.partition_id, expected.record_offset, course_id,
       count(delivered.record_offset) AS match_count,
       make_timestamp(epoch_us(min(delivered.arrival_time))) AS first_match_time
FROM expected
LEFT JOIN (SELECT DISTINCT * FROM video_topic) AS delivered
    ON delivered.record_value = expected.record_value
   AND abs(epoch_us(delivered.arrival_time) - epoch_us(expected.arrival_time)) <= 60000000
GROUP BY expected.partition_id, expected.record_offset, course_id
