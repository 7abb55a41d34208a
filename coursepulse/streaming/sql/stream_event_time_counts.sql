WITH classified AS (
    SELECT course_id, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           epoch_us(arrival_time) >= epoch_us(window_end + INTERVAL 10 MINUTES) AS too_late
    FROM course_accepted
)
SELECT window_end, course_id, count(*) FILTER (NOT too_late) AS event_count,
       count(*) FILTER (too_late) AS too_late_count
FROM classified
GROUP BY window_end, course_id
