WITH windowed AS (
    SELECT *, (epoch_us(arrival_time) // 10000000 + unnest(range(1, 7))) * 10000 AS end_ms
    FROM user_accepted
)
SELECT epoch_ms(end_ms - 60000) AS window_start, epoch_ms(end_ms) AS window_end,
       count(DISTINCT user_id) AS user_count
FROM windowed
GROUP BY end_ms
