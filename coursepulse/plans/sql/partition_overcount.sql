WITH windowed AS (
    SELECT *, (epoch_us(arrival_time) // 10000000 + unnest(range(1, 7))) * 10000 AS end_ms
    FROM course_accepted
), users AS (
    SELECT end_ms, course_id, count(DISTINCT partition_id) AS partition_count
    FROM windowed
    GROUP BY end_ms, course_id, user_id
)
SELECT epoch_ms(end_ms) AS window_end, course_id, sum(partition_count)::BIGINT AS summed_users,
       count(*) AS exact_users, count(*) FILTER (partition_count > 1) AS split_users
FROM users
GROUP BY end_ms, course_id
HAVING summed_users > exact_users
