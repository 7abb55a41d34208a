WITH refreshed AS (
    SELECT course_id, event_type, partition_id, count(*) AS event_count,
           epoch_ms((epoch_us(arrival_time) // 3600000000 + 1) * 3600000) AS window_end
    FROM course_accepted
    GROUP BY course_id, event_type, partition_id, window_end
    QUALIFY window_end = max(window_end) OVER (PARTITION BY course_id, event_type, partition_id)
)
SELECT course_id, event_type, partition_id,
       coalesce(refreshed.event_count, earlier.event_count) AS event_count, window_end,
       CASE WHEN earlier.course_id IS NULL THEN 'inserted' WHEN window_end IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
FROM prior_type_counts AS earlier
FULL JOIN refreshed USING (course_id, event_type, partition_id)
