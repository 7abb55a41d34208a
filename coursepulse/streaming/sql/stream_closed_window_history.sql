WITH windowed AS (
    SELECT *, (epoch_us(arrival_time) // 10000000 + unnest(range(1, 7))) * 10000 AS end_ms
    FROM course_accepted
)
SELECT epoch_ms(end_ms) AS window_end, course_id,
       count(DISTINCT user_id) AS user_count, count(*) AS event_count
FROM windowed
WHERE end_ms <= (SELECT epoch_us(max(arrival_time)) // 1000 - 120000 FROM course_topic)
GROUP BY end_ms, course_id
