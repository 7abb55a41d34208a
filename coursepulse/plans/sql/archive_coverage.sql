WITH sightings AS (
    SELECT course_id, user_id, session_id, event_type, epoch_us(event_time) AS micros,
           true AS archived
    FROM archive_accepted
    WHERE intact
    UNION ALL
    SELECT course_id, user_id, session_id, event_type, epoch_us(event_time), false
    FROM stored_events
), distinct_events AS (
    SELECT date_trunc('hour', make_timestamp(micros)) AS hour_start,
           bool_or(archived) AS in_archive, bool_or(NOT archived) AS in_table
    FROM sightings
    GROUP BY course_id, user_id, session_id, event_type, micros
    HAVING in_archive OR micros BETWEEN (SELECT min(batch_ms) * 1000 FROM archive_lines)
                                    AND (SELECT max(batch_ms) * 1000 FROM archive_lines)
)
SELECT hour_start,
       count(*) FILTER (in_archive AND in_table) AS in_both,
       count(*) FILTER (NOT in_table) AS only_in_archive,
       count(*) FILTER (NOT in_archive) AS only_in_table
FROM distinct_events
GROUP BY hour_start
