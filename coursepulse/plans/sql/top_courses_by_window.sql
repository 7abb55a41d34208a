WITH windowed AS (
    SELECT *, (epoch_us(arrival_time) // 60000000 + unnest(range(1, 61))) * 60000 AS end_ms
    FROM course_accepted
), leaders AS (
    SELECT end_ms, course_id, count(DISTINCT user_id) AS user_count,
           (row_number() OVER (PARTITION BY end_ms ORDER BY user_count DESC, course_id))::INT AS place
    FROM windowed
    GROUP BY end_ms, course_id
    QUALIFY place <= 10
)
SELECT epoch_ms(now.end_ms) AS window_end, now.place, now.course_id, now.user_count,
       earlier.place AS previous_place
FROM leaders AS now
LEFT JOIN leaders AS earlier ON earlier.course_id = now.course_id AND earlier.end_ms = now.end_ms - 60000
