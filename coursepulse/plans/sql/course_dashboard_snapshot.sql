WITH arrivals AS (
    SELECT *, epoch_us(TIMESTAMP '2024-10-27 02:00:00') - epoch_us(arrival_time) AS age_us
    FROM (SELECT false AS is_video, * FROM course_accepted
          UNION ALL
          SELECT true, * FROM video_accepted)
    WHERE age_us > 0
), gaps AS (
    SELECT *, age_us <= 3600000000 AS in_hour,
           lead(event_second) OVER (PARTITION BY is_video, in_hour, course_id, user_id, partition_id
                                    ORDER BY event_second, record_offset) - event_second AS gap
    FROM arrivals
)
SELECT course_id, make_timestamp(epoch_us(max(arrival_time))) AS last_arrival,
       count(DISTINCT user_id) FILTER (NOT is_video AND age_us <= 60000000) AS user_count,
       count(*) FILTER (NOT is_video AND in_hour) AS event_count,
       coalesce(sum(gap) FILTER (is_video AND in_hour AND event_type = 'play_video'), 0)::BIGINT
           AS play_time
FROM gaps
GROUP BY course_id
