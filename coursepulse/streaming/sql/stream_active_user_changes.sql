WITH windowed AS (
    SELECT *, unnest(range(7)) AS age FROM course_accepted
), numbered AS (
    SELECT *, epoch_us(arrival_time) // 10000000 + age AS window_no FROM windowed
)
SELECT course_id, epoch_ms((window_no + 1) * 10000) AS window_end,
       count(DISTINCT user_id) FILTER (age < 6) AS user_count,
       count(DISTINCT user_id) FILTER (age > 0) AS previous_count
FROM numbered
WHERE window_no <= (SELECT epoch_us(max(arrival_time)) // 10000000 FROM course_topic)
GROUP BY course_id, window_no
HAVING user_count != previous_count
