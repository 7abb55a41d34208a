WITH windowed AS (
    SELECT *, epoch_us(arrival_time) // 60000000 + unnest(range(60)) AS window_no FROM video_accepted
), gaps AS (
    SELECT *,
           lead(event_second) OVER (PARTITION BY window_no, course_id, user_id, partition_id
                                    ORDER BY event_second, record_offset) - event_second AS gap
    FROM windowed
    WHERE window_no <= (SELECT epoch_us(max(arrival_time)) // 60000000 FROM video_topic)
)
SELECT course_id, partition_id, epoch_ms((window_no + 1) * 60000) AS window_end,
       coalesce(sum(gap) FILTER (event_type = 'play_video'), 0)::BIGINT AS play_time
FROM gaps
GROUP BY course_id, partition_id, window_no
QUALIFY window_no = max(window_no) OVER (PARTITION BY course_id, partition_id)
