WITH leads AS (
    SELECT user_id, session_id, epoch_ms(event_time) - epoch_us(arrival_time) // 1000 AS lead_ms
    FROM course_accepted
    WHERE session_id != ''
)
SELECT user_id, session_id, count(*) AS event_count,
       count(*) FILTER (abs(lead_ms) > 300000) AS off_events,
       max(lead_ms) AS skew_ms,
       max(lead_ms) - min(lead_ms) AS jitter_ms,
       CASE WHEN min(lead_ms) < -365::BIGINT * 86400000 THEN 'reset'
            WHEN skew_ms > 300000 THEN 'ahead'
            WHEN jitter_ms > 300000 THEN 'buffered'
            ELSE 'behind' END AS verdict
FROM leads
GROUP BY user_id, session_id
HAVING off_events > 0
