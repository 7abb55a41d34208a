SELECT DISTINCT
       md5(concat_ws(':', partition_id, record_offset, epoch_us(arrival_time)))::UUID::VARCHAR AS uuid,
       course_id, user_id, session_id, event_type, event_time, partition_id, record_offset
FROM course_accepted
