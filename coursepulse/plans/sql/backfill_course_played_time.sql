WITH windowed AS (
    SELECT *, (epoch_us(arrival_time) // 60000000 + unnest(range(1, 61))) * 60000 AS end_ms
    FROM video_accepted
), gaps AS (
    SELECT *,
           lead(event_second) OVER (PARTITION BY end_ms, course_id, user_id, partition_id
                                    ORDER BY event_second, record_offset) - event_second AS gap
    FROM windowed
)
SELECT epoch_ms(end_ms - 3600000) AS window_start, epoch_ms(end_ms) AS window_end,
       course_id, partition_id,
       coalesce(sum(gap) FILTER (event_type = 'play_video'), 0)::BIGINT AS play_time
FROM gaps
GROUP BY end_ms, course_id, partition_id
