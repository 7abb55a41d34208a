SELECT min(uuid) AS uuid, course_id, user_id, session_id, event_type,
       make_timestamp(epoch_us(event_time)) AS event_time, count(*) AS copies
FROM stored_events
GROUP BY course_id, user_id, session_id, event_type, stored_events.event_time
