WITH gaps AS (
    SELECT *, date_trunc('hour', epoch_ms(batch_ms)) AS hour_start,
           lead(event_second) OVER (
               PARTITION BY hour_start, course_id, user_id, file_no,
                            regexp_matches(event_type, '[Vv][Ii][Dd][Ee][Oo]')
               ORDER BY event_second, batch_ms, line_no) - event_second AS gap
    FROM archive_accepted
    WHERE intact
)
SELECT hour_start, course_id, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       coalesce(sum(gap) FILTER (event_type = 'play_video'), 0)::BIGINT AS play_time
FROM gaps
GROUP BY hour_start, course_id
