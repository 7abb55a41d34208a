WITH moves AS (
    SELECT event_type AS from_type, lead(event_type) OVER in_session AS to_type,
           (epoch_us(lead(event_time) OVER in_session) - epoch_us(event_time)) / 1e6 AS gap
    FROM (SELECT DISTINCT course_id, user_id, session_id, event_type, event_time
          FROM stored_events
          WHERE session_id != '' AND event_type IS NOT NULL AND event_time IS NOT NULL)
    WINDOW in_session AS (PARTITION BY course_id, user_id, session_id ORDER BY event_time, event_type)
)
SELECT from_type, to_type, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability,
       avg(gap) AS mean_seconds
FROM moves
GROUP BY from_type, to_type
