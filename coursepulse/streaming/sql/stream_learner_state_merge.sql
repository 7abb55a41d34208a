WITH history AS (
    SELECT course_id, user_id, event_type, make_timestamp(epoch_us(event_time)) AS moment
    FROM stored_events
    WHERE event_type IS NOT NULL AND event_time IS NOT NULL
    UNION ALL
    SELECT course_id, user_id, event_type, event_time FROM course_accepted
)
SELECT course_id, user_id, count(*) AS event_count, min(moment) AS first_event_time,
       max(moment) AS last_event_time, last(event_type ORDER BY moment, event_type) AS last_event_type
FROM history
GROUP BY course_id, user_id
