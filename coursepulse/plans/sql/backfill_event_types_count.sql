WITH windowed AS (
    SELECT *, (epoch_us(arrival_time) // 60000000 + unnest(range(1, 61))) * 60000 AS end_ms
    FROM course_accepted
)
SELECT epoch_ms(end_ms - 3600000) AS window_start, epoch_ms(end_ms) AS window_end,
       event_type, partition_id, count(*) AS event_count,
       (sum(count(*)) OVER (PARTITION BY end_ms, event_type))::BIGINT AS type_total
FROM windowed
GROUP BY end_ms, event_type, partition_id
