WITH windowed AS (
    SELECT *, epoch_us(arrival_time) // 60000000 + unnest(range(60)) AS window_no FROM course_accepted
)
SELECT event_type, partition_id, epoch_ms((window_no + 1) * 60000) AS window_end,
       count(*) AS event_count
FROM windowed
WHERE window_no <= (SELECT epoch_us(max(arrival_time)) // 60000000 FROM course_topic)
GROUP BY event_type, partition_id, window_no
QUALIFY window_no = max(window_no) OVER (PARTITION BY event_type, partition_id)
