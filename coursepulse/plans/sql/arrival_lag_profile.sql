WITH records AS (
    SELECT DISTINCT partition_id, record_offset, course_id, user_id, event_time,
           epoch_ms(epoch_us(arrival_time) // 3600000000 * 3600000) AS hour_start,
           epoch_us(arrival_time) // 1000 - epoch_ms(event_time) AS lag_ms
    FROM course_accepted
), ranked AS (
    SELECT *,
           100 * row_number() OVER (PARTITION BY hour_start ORDER BY lag_ms) AS hundredfold_rank,
           count(*) OVER (PARTITION BY hour_start) AS in_hour,
           max(event_time) OVER (PARTITION BY course_id, user_id, partition_id
                                 ORDER BY record_offset) AS latest_so_far
    FROM records
)
SELECT hour_start, count(*) AS record_count, count(*) FILTER (lag_ms < 0) AS negative_count,
       count(*) FILTER (lag_ms > 60000) AS over_minute,
       count(*) FILTER (lag_ms > 3600000) AS over_hour,
       min(lag_ms) FILTER (hundredfold_rank >= 50 * in_hour) AS p50_ms,
       min(lag_ms) FILTER (hundredfold_rank >= 95 * in_hour) AS p95_ms,
       min(lag_ms) FILTER (hundredfold_rank >= 99 * in_hour) AS p99_ms,
       max(lag_ms) AS max_ms, count(*) FILTER (latest_so_far > event_time) AS out_of_order
FROM ranked
GROUP BY hour_start
