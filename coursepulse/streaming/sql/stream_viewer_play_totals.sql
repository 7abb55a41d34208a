WITH gaps AS (
    SELECT *,
           lead(event_second) OVER (PARTITION BY course_id, user_id
                                    ORDER BY event_second, partition_id, record_offset)
               - event_second AS gap
    FROM video_accepted
)
SELECT course_id, user_id,
       coalesce(sum(gap) FILTER (event_type = 'play_video'), 0)::BIGINT AS play_time,
       max(event_second) AS last_second, bool_or(gap IS NULL AND event_type = 'play_video') AS playing
FROM gaps
GROUP BY course_id, user_id
