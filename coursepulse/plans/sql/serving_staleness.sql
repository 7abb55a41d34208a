WITH windowed AS (
    SELECT *, epoch_ms((epoch_us(arrival_time) // 10000000 + unnest(range(1, 7))) * 10000) AS window_end
    FROM course_accepted
), served AS (
    SELECT course_id, window_end, count(DISTINCT user_id) AS user_count,
           window_end < TIMESTAMP '2024-10-27 02:00:00' AS stale
    FROM windowed
    WHERE window_end <= TIMESTAMP '2024-10-27 02:00:00'
    GROUP BY course_id, partition_id, window_end
    QUALIFY window_end = max(window_end) OVER (PARTITION BY course_id, partition_id)
)
SELECT course_id,
       sum(user_count)::BIGINT AS served_users,
       coalesce(sum(user_count) FILTER (NOT stale), 0)::BIGINT AS current_users,
       count(*) FILTER (stale) AS stale_rows,
       min(window_end) AS oldest_window_end
FROM served
GROUP BY course_id
