WITH windowed AS (
    SELECT *, date_trunc('minute', event_time) + to_minutes(unnest(range(1, 61))) AS window_end
    FROM video_accepted
), gaps AS (
    SELECT *,
           lead(event_second) OVER (PARTITION BY window_end, course_id, user_id
                                    ORDER BY event_second, partition_id, record_offset)
               - event_second AS gap
    FROM windowed
)
SELECT window_end, course_id, count(DISTINCT user_id) AS viewer_count,
       coalesce(sum(gap) FILTER (event_type = 'play_video'), 0)::BIGINT AS play_time
FROM gaps
GROUP BY window_end, course_id
