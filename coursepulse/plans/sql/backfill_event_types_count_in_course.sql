WITH windowed AS (
    SELECT *, (epoch_us(arrival_time) // 60000000 + unnest(range(1, 61))) * 60000 AS end_ms
    FROM course_accepted
)
SELECT epoch_ms(end_ms - 3600000) AS window_start, epoch_ms(end_ms) AS window_end,
       course_id, event_type, count(*) AS event_count
FROM windowed
GROUP BY end_ms, course_id, event_type
