SELECT partition_id, record_offset, make_timestamp(epoch_us(arrival_time)) AS arrival_time,
       course_id, user_id, session_id, event_type, event_time,
       user_id IS NOT NULL AS for_active_users,
       for_active_users AND course_id IS NOT NULL AND event_type IS NOT NULL
           AND event_time IS NOT NULL AS for_played_time,
       for_played_time AND session_id IS NOT NULL AS is_valid
FROM course_decoded
