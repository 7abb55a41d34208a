WITH gaps AS (
    SELECT *, epoch_us(event_time) AS micros,
           micros - lag(micros) OVER (PARTITION BY user_id, session_id ORDER BY event_time) AS gap
    FROM stored_events
    WHERE event_time IS NOT NULL AND session_id != ''
)
SELECT user_id, session_id,
       make_timestamp(min(micros)) AS start_time, make_timestamp(max(micros)) AS end_time,
       first(event_type ORDER BY event_time, uuid) AS entry_type,
       last(event_type ORDER BY event_time, uuid) AS exit_type,
       count(*) AS event_count, count(DISTINCT course_id) AS course_count,
       max(gap) // 1000 AS longest_gap_ms
FROM gaps
GROUP BY user_id, session_id
