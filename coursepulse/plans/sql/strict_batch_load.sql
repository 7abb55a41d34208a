WITH records AS (
    SELECT DISTINCT partition_id, record_offset,
           epoch_ms((epoch_us(arrival_time) // 10000000 + 1) * 10000) AS batch_end,
           course_id IS NULL OR user_id IS NULL OR session_id IS NULL OR event_type IS NULL
               OR event_time IS NULL AS invalid
    FROM course_decoded
)
SELECT partition_id, batch_end, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) AS record_count, count(*) FILTER (invalid) AS invalid_count,
       min(record_offset) FILTER (invalid) AS first_invalid_offset,
       CASE WHEN invalid_count = 0 THEN record_count ELSE 0 END AS loaded_count
FROM records
GROUP BY partition_id, batch_end
