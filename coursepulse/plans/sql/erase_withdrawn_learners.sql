WITH withdrawn AS (
    SELECT DISTINCT course_id, user_id
    FROM stored_events
    QUALIFY event_type = 'unenroll'
        AND event_time = max(event_time) OVER (PARTITION BY course_id, user_id)
), records AS (
    SELECT archive_decoded.*, line_text,
           intact AND course_id IS NOT NULL AND user_id IS NOT NULL AS is_named
    FROM archive_decoded JOIN archive_lines USING (batch_ms, file_no, line_no)
), verdicts AS (
    SELECT 'stored_events' AS store, event_time::DATE AS data_day, 1 AS size,
           EXISTS (FROM withdrawn AS w
                   WHERE w.course_id = e.course_id AND w.user_id = e.user_id) AS is_removed
    FROM stored_events AS e
    UNION ALL
    SELECT 'archive_lines', epoch_ms(batch_ms)::DATE, line_count,
           EXISTS (FROM withdrawn AS w
                   WHERE if(is_named, w.course_id = r.course_id AND w.user_id = r.user_id,
                            starts_with(line_text, '(' || w.user_id || ':' || w.course_id || ',')))
    FROM records AS r
)
SELECT store, data_day,
       sum(if(is_removed, 0, size))::BIGINT AS kept_rows,
       sum(if(is_removed, size, 0))::BIGINT AS removed_rows
FROM verdicts
GROUP BY ALL
