WITH windowed AS (
    SELECT *, epoch_us(arrival_time) // 10000000 + unnest(range(6)) AS window_no FROM user_accepted
)
SELECT 1 AS tof, partition_id, epoch_ms((window_no + 1) * 10000) AS window_end,
       count(DISTINCT user_id) AS user_count
FROM windowed
WHERE window_no <= (SELECT epoch_us(max(arrival_time)) // 10000000 FROM user_topic)
GROUP BY partition_id, window_no
QUALIFY window_no = max(window_no) OVER (PARTITION BY partition_id)
