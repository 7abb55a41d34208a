WITH counted AS (
    SELECT course_id, epoch_us(arrival_time) // 60000000 AS minute_no, count(*) AS event_count,
           coalesce(sum(count(*)) OVER (PARTITION BY course_id ORDER BY minute_no
                                        RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING), 0) AS hour_count
    FROM course_accepted
    GROUP BY course_id, minute_no
)
SELECT course_id, epoch_ms(minute_no * 60000) AS minute_start, event_count,
       hour_count::BIGINT AS hour_count
FROM counted
WHERE event_count >= 10 AND 60 * event_count > 3 * hour_count
  AND (minute_no - 60) * 60000000 >= (SELECT epoch_us(min(arrival_time)) FROM course_topic)
